import pytest

from curbside.operators import categories, locations
from curbside.schema import CODE_LABELS_SCHEMA
from tests import golden


@pytest.fixture()
def counts(spark):
    return locations.location_counts(golden.violations(spark))


def test_group_counts_count_groups_not_tickets(spark, counts):
    got = {r.violation_code: r.group_count for r in categories.code_group_counts(counts).collect()}
    assert got == {"21": 3, "10": 1, "37": 1, "38": 1, "4": 1}


def test_shares_merge_shared_labels(spark, counts):
    got = {r.label: (r.group_count, r.share) for r in categories.code_shares(counts, golden.definitions(spark)).collect()}
    assert got["Street cleaning"] == (3, pytest.approx(3 / 7))
    assert got["Meter"] == (2, pytest.approx(2 / 7))
    assert got["Description for code 4 not available."] == (1, pytest.approx(1 / 7))
    assert got["Description for code 10 not available."] == (1, pytest.approx(1 / 7))
    assert sum(s for _, s in got.values()) == pytest.approx(1.0)


def test_first_definition_keeps_a_null_first_record(spark):
    got = {r.code: (r.definition, r.source_order) for r in categories.first_definition(golden.definitions(spark)).collect()}
    assert got["4"] == (None, 4)
    assert got["21"] == ("Street cleaning", 0)


def test_option_labels_fall_back(spark):
    got = {r.violation_code: r.label for r in categories.describe_code_options(golden.violations(spark), golden.definitions(spark)).collect()}
    assert got["10"] == got["4"] == got["99"] == "Description not available."
    assert got["38"] == "Meter"


def test_option_lists_sort_as_text(spark):
    v = golden.violations(spark)
    codes = [r.violation_code for r in categories.code_options(v).orderBy("option_order").collect()]
    assert codes == ["10", "14", "21", "37", "38", "4", "99"]
    boroughs = [r.boro for r in categories.borough_options(v).orderBy("option_order").collect()]
    assert boroughs == ["B", "BX", "K", "M", "Q", "SI"]


def test_borough_names_pass_unknown_values_through(spark):
    v = golden.violations(spark)
    got = {r.boro: r.borough_name for r in categories.decode_boroughs(categories.distinct_boroughs(v)).collect()}
    assert got == {
        "Q": "Queens", "M": "Manhattan", "B": "Brooklyn", "BX": "Bronx", "SI": "Staten Island", "K": "K", None: None,
    }


def test_aliases_one_row_per_label(spark):
    # Made-up alias lists covering two labels, a null list, an empty list and a null element.
    labels = spark.createDataFrame(
        [("21", ["Cleaning", "Sweeping"]), ("38", None), ("37", []), ("4", ["Hire", None])], CODE_LABELS_SCHEMA
    )
    got = sorted(
        categories.code_aliases(golden.violations(spark), labels).collect(), key=lambda r: (r[0], r[1] or "")
    )
    pairs = [(r.violation_code, r.alias) for r in got]
    assert ("21", "Cleaning") in pairs and ("21", "Sweeping") in pairs
    assert ("38", None) in pairs and ("37", None) in pairs and ("10", None) in pairs
    assert ("4", "Hire") in pairs and ("4", None) in pairs
    assert len(pairs) == 2 + 1 + 1 + 2 + 1 + 1 + 1  # 21, 38, 37, 4, 10, 14, 99


def test_conflicts_and_unknown_codes(spark):
    defs = golden.definitions(spark)
    got = {r.code: tuple(r)[1:] for r in categories.definition_conflicts(defs).collect()}
    assert got == {"21": (2, 2, "Street cleaning"), "4": (2, 1, None)}
    unknown = {r.violation_code: r.ticket_count for r in categories.unknown_codes(golden.violations(spark), defs).collect()}
    assert unknown == {"10": 1, "99": 1}


def test_labels_keep_row_count(spark, counts):
    n = categories.code_group_counts(counts).count()
    assert categories.describe_code_counts(counts, golden.definitions(spark)).count() == n
