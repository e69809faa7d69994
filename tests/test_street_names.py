import collections
import random
import re

from curbside import jobs
from curbside.operators.street_names import street_name_variants


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_variants(streets):
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    names = collections.Counter(re.sub(" +", " ", s.translate(upper)).strip(" ") for s in streets if s is not None)
    names.pop("", None)
    by_digits = collections.defaultdict(list)
    for name in names:
        by_digits[re.sub("[^0-9]", "", name)].append(name)
    found = set()
    for group in by_digits.values():
        group.sort(key=lambda n: (-names[n], n.encode()))
        for k, name in enumerate(group):
            for other in group[k + 1 :]:
                if abs(len(name) - len(other)) <= 2 and (distance := edits(name, other)) <= 2:
                    found.add((name, other, distance, names[name], names[other]))
    return found


def test_finds_all_pairs_within_two_edits(spark):
    r = random.Random(9)
    # Made-up street names with typing errors, very short and very long ones, and accents.
    streets = ["Main St", "Broadway", "W 14 St", "E 14 St", "Élan Ave", "a", "b", "ab", "abc", "1", "12", "x" * 400] * 2
    streets += ["MAIN  ST ", "W 15 St", None, "", "   ", "É", "中文 街", "中 街", "x" * 398 + "y", "tab\tst", "tab st"]
    for name in list(filter(None, streets)) * 12:
        letters = list(name)
        for _ in range(r.randrange(1, 4)):
            at = r.randrange(len(letters) + 1)
            letters[at : at + r.randrange(2)] = r.choice(["", "e", "é", "t"])
        streets.append("".join(letters))
    found = street_name_variants(spark.createDataFrame([(s,) for s in streets], "street_name string")).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == plain_variants(streets)


def test_job_finds_all_pairs_of_the_table(spark, tables):
    streets = [r[0] for r in spark.read.parquet(f"{tables}/parking_tickets.parquet").select("street_name").collect()]
    assert {tuple(r) for r in jobs.street_name_variants(spark, tables).collect()} == plain_variants(streets)
