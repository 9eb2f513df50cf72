"""Weak supervision: quality rules vote or abstain, and their votes are weighed by estimated reliability.

No document has to pass every rule.  Expectation-maximisation over the counts
of all vote patterns finds how often each rule votes each way on good and on
bad documents; a document is kept if its votes make it more likely good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.staging import stage

BREAKS = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Rule name -> (condition to vote against, condition to vote for); otherwise it abstains.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    "capitals": ("n_capitals > 0.4 * word_chars", "n_capitals < 0.2 * word_chars"),
    "letters": ("n_letters < 0.9 * word_chars", "n_letters > 0.93 * word_chars"),
    "repeated_lines": ("n_dup_lines > 0.2 * n_lines", "n_dup_lines = 0"),
    "repeated_words": ("n_repeat_words > 0.2 * n_words", "n_repeat_words < 0.1 * n_words"),
    "word_length": ("word_chars < 2.5 * n_words or word_chars > 12 * n_words",
                    "word_chars between 3 * n_words and 10 * n_words"),
}
SLIP = 0.005  # every rule is taken to vote against so many good documents at least
TOLERANCE = 1e-4
MAX_ROUNDS = 30


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but space and tab to carriage return; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAKS), "")


def _removed(text: str, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(F.col(text), characters, ""))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of words, characters, symbols and repetitions in each whole text.

    Repeated words are found by sorting the hashes of all three-word windows,
    each with its position in the low bits, and comparing neighbours.
    """
    df = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    df = df.withColumn("words", words_of(F.col("text"))).withColumn("n", F.size("words"))
    df = df.withColumn("places", F.expr("cast(pow(2, ceil(log2(greatest(n, 2)))) as bigint)"))
    df = df.withColumn("windows", F.expr("""
        case when n >= 3 then sort_array(transform(transform(sequence(0, n - 3),
            i -> named_struct('i', i, 'h', xxhash64(words[i], words[i + 1], words[i + 2]))),
            x -> x.h - pmod(x.h, places) + x.i)) else array() end"""))
    same = """(get(windows, j {0} 1) - pmod(get(windows, j {0} 1), places) = x - pmod(x, places)
        and slice(words, cast(pmod(get(windows, j {0} 1), places) as int) + 1, 3)
            = slice(words, cast(pmod(x, places) as int) + 1, 3))"""
    df = df.withColumn("repeated", F.expr(f"""
        sort_array(transform(filter(windows, (x, j) -> coalesce({same.format('-')}, false)
                                                    or coalesce({same.format('+')}, false)), x -> pmod(x, places)))"""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    return df.withColumn("lines", lines).select(
        "doc_id", F.col("n").cast("long").alias("n_words"),
        F.length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        _removed("text", SYMBOLS).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"\P{L}+", "")).cast("long").alias("n_letters"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(repeated, named_struct('last', -3L, 'total', 0L),
            (s, p) -> named_struct('last', p, 'total', s.total + least(3L, p - s.last)), s -> s.total)""")
        .alias("n_repeat_words"))


def _likelihood(share: dict, good: int) -> Column:
    out = F.lit(share["prior"][good])
    for rule in RULES:
        odds = share[rule][good]
        out = out * F.when(F.col(rule) > 0, odds[1]).when(F.col(rule) < 0, odds[-1]).otherwise(odds[0])
    return out


def posterior(share: dict) -> Column:
    """The chance that a document with these votes is good."""
    good = _likelihood(share, 1)
    return good / (good + _likelihood(share, 0))


def estimate_reliability(votes: DataFrame) -> dict:
    """How often each rule votes -1, 0 and 1 on bad (0) and good (1) documents, and the share of either.

    ``votes`` has a row per document.  Only its vote patterns, at most three to the number
    of rules, take part in the rounds; each round fetches one row of sums.
    """
    patterns = stage(votes.groupBy(*RULES).agg(F.count("*").alias("n")).coalesce(1), "votes")
    # At first all rules are believed alike; a vote against says more than one for, which most bad documents get too.
    share = {"prior": (0.2, 0.8)} | {r: ({-1: 0.3, 0: 0.1, 1: 0.6}, {-1: SLIP, 0: 0.2 - SLIP, 1: 0.8}) for r in RULES}
    for _ in range(MAX_ROUNDS):
        good = posterior(share)
        sides = {1: F.col("n") * good, 0: F.col("n") * (1 - good)}
        sums = patterns.agg(*(F.sum(w).alias(f"all_{g}") for g, w in sides.items()),
                            *(F.sum(F.when(F.col(r) == v, w).otherwise(0.0)).alias(f"{r}_{v}_{g}")
                              for g, w in sides.items() for r in RULES for v in (-1, 0, 1))).first()
        if sums["all_0"] is None:
            break
        total = sums["all_0"] + sums["all_1"]
        new = {"prior": tuple((sums[f"all_{g}"] + 1) / (total + 2) for g in (0, 1))}
        for r in RULES:
            new[r] = tuple({v: (sums[f"{r}_{v}_{g}"] + 1) / (sums[f"all_{g}"] + 3) for v in (-1, 0, 1)} for g in (0, 1))
            new[r][1][-1] = max(new[r][1][-1], SLIP)
        moved = max(abs(new[r][g][v] - share[r][g][v]) for r in RULES for g in (0, 1) for v in (-1, 0, 1))
        share = new
        if moved < TOLERANCE:
            break
    return share


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The statistics of each document, ``base_failed``, its ``quality`` chance and whether it is ``kept``.

    Documents under 50 words, or with over half their words in repeated
    three-word windows, fail at once; NULL and empty texts are among them.  The rules judge the
    others.  Repeated rows are judged alike; an empty table gives an empty one.
    """
    stats = text_statistics(docs, id_col, text_col).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    for rule, (against, in_favour) in RULES.items():
        stats = stats.withColumn(rule, F.expr(f"case when {against} then -1 when {in_favour} then 1 else 0 end"))
    stats = stage(stats, "quality")
    quality = posterior(estimate_reliability(stats.where("not base_failed")))
    return (stats.withColumn("quality", quality).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
            .withColumnRenamed("doc_id", id_col))
