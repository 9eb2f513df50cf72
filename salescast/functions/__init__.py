"""Column expressions: local-calendar periods, month vocabularies, values and question text."""
