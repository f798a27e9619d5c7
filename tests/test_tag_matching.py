"""Tag lists whose names differ from the history's in case or trailing spaces."""

from tagseries.operators.series import LOOSE_NAMES, join_tags
from tagseries.operators.tags import corrected_tags

HISTORY = ["Å1.PV", "å1.pv", "A1.PV", "Straße", "two", "two", " two", "never listed"]
LISTED = ["å1.PV ", "Å1.PV", "Å1.PV", "STRASSE", "TWO  ", "two\t", None, "retired", "retired"]


def _tables(spark):
    return (spark.createDataFrame([(n, i) for i, n in enumerate(HISTORY)], "tag_name string, i int"),
            spark.createDataFrame([(n, str(i)) for i, n in enumerate(LISTED)], "tag_name string, note string"))


def test_corrected_list_and_entries_without_history(spark):
    matched, unmatched = corrected_tags(*_tables(spark))
    assert sorted(map(tuple, matched.collect())) == [("two", 1, 0, 2), ("Å1.PV", 3, 2, 1), ("å1.pv", 3, 0, 1)]
    assert sorted(map(tuple, unmatched.collect())) == [("STRASSE", 1), ("retired", 2), ("two\t", 1)]
    assert dict(matched.dtypes)["tag_name"] == "string"


def test_joins_match_exactly_unless_a_collation_is_given(spark):
    history, tags = _tables(spark)
    assert [r["i"] for r in join_tags(history, tags, "semi").collect()] == [0]
    assert sorted(r["i"] for r in join_tags(history, tags, "semi", collation=LOOSE_NAMES).collect()) == [0, 1, 4, 5]
    loose = join_tags(history, tags, collation=LOOSE_NAMES)
    assert loose.columns == ["tag_name", "i", "note"]
    assert sorted((r["i"], r["note"]) for r in loose.collect()) == [(i, n) for i in (0, 1) for n in "012"] + [(4, "4"), (5, "4")]
