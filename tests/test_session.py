from concurrent.futures import ThreadPoolExecutor

from salescast import session


def test_package_is_sent_once_from_many_threads(spark, monkeypatch):
    monkeypatch.setattr(session, "_SHIPPED", set())
    sent = []
    monkeypatch.setattr(spark.sparkContext, "addPyFile", sent.append)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(session.ship_package, [spark] * 16))
    assert len(sent) == 1
