"""JDBC helpers that need no database."""

from tagseries.sources.jdbc import request_predicates, window_predicates


def test_window_predicates_bound_each_window_and_quote_tags():
    preds = window_predicates([("2024-03-10 00:00:00", "2024-03-10 01:00:00")], tags=["a'b", "c"])
    assert preds == ["DateTime >= '2024-03-10 00:00:00.000' AND DateTime < '2024-03-10 01:00:00.000'"
                     " AND TagName IN ('a''b','c')"]


def test_requests_ask_for_each_window_and_tag_once():
    windows = [(f"2024-03-10 0{h}:00:00", f"2024-03-10 0{h + 1}:00:00") for h in range(3)]
    tags = [f"t{i}" for i in range(120)]
    asked = [p.split(" AND TagName IN ") for p in request_predicates(windows, tags + tags[:60])]
    pairs = [(window, tag) for window, names in asked for tag in names.strip("()").split(",")]
    assert len(asked) == 9 and len(pairs) == len(set(pairs)) == 360
    assert all(len(names.split(",")) <= 50 for _, names in asked)
    assert request_predicates(windows, []) == ["1 = 0"] and len(request_predicates(windows, None)) == 3
