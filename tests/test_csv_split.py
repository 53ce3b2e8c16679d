"""The regular-expression CSV splitter agrees with Python's csv module.

Fields are random text made up for the test, with commas, quotes and blanks.
"""

import csv
import io
import random

from pyspark.sql import functions as F

from spokestat.sources.csv_lines import split_csv_line


def _lines(n=3000, seed=3):
    rnd = random.Random(seed)
    alphabet = ['a', 'Z', '0', ' ', ',', '"', 'é', 'ß', '-', '.']
    lines = []
    for _ in range(n):
        fields = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6)))
                  for _ in range(rnd.randint(1, 6))]
        buf = io.StringIO()
        csv.writer(buf, quoting=rnd.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
                   lineterminator="").writerow(fields)
        lines.append((buf.getvalue(), fields))
    return lines


def test_split_round_trips_written_rows(spark):
    cases = _lines()
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(cases)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", split_csv_line(F.col("line")).alias("f")).collect()}
    for i, (line, fields) in enumerate(cases):
        assert got[i] == fields, (line, got[i], fields)
