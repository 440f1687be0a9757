"""Load checks on made-up booking rows with NULLs, repeats, odd statuses and unknown providers."""

from __future__ import annotations

import datetime as dt

from runwatch import schemas
from runwatch.operators import quality
from tests import builders as b

T0 = dt.datetime(2024, 1, 1)


def _loads(spark):
    # Made-up loaded rows: r1 has a NULL key, a repeated key (three times), bad statuses and an unknown provider.
    rows = [
        ("r1", 1, 10, "CONFIRMED"),
        ("r1", 2, 10, "CONFIRMED"),
        ("r1", 2, 10, "CONFIRMED"),
        ("r1", 2, 99, "confirmed"),
        ("r1", None, None, "CONFIRMED "),
        ("r1", None, 10, ""),
        ("r2", 1, 11, None),
        ("r2", 3, 11, "PENDING"),
    ]
    return spark.createDataFrame([(r, k, p, s, 1.0, "EUR", T0, T0) for r, k, p, s in rows], schemas.BOOKING_LOADS)


def _extract(spark):
    rows = [("r1", i, 10, "pms-alpha", T0) for i in range(3)] + [("r3", i, 10, "direct-web", T0) for i in range(60)]
    return spark.createDataFrame(rows, schemas.BOOKING_EXTRACT)


def _registry(spark):
    return spark.createDataFrame([(10, "p10", "DE", True, T0), (11, "p11", None, None, T0)], schemas.PROVIDER_REGISTRY)


def _counts(df):
    return {r.run_id: r.failed_records for r in df.collect()}


def test_single_checks(spark):
    loads = _loads(spark)
    assert _counts(quality.check_key_not_null(loads)) == {"r1": 2, "r2": 0}
    assert _counts(quality.check_key_unique(loads)) == {"r1": 2, "r2": 0}
    assert _counts(quality.check_accepted_values(loads)) == {"r1": 3, "r2": 1}
    assert _counts(quality.check_foreign_key(loads, _registry(spark))) == {"r1": 1, "r2": 0}
    assert _counts(quality.check_row_count(_extract(spark), loads)) == {"r1": 3, "r2": 2, "r3": 60}


def test_ledger_measures_runs_and_gates_failures(spark):
    runs = spark.createDataFrame(
        [
            ("r1", "j", T0.date(), T0, T0, "SUCCESS", 1, 1, 1, None, None),
            ("r3", "j", T0.date(), T0, T0, "SKIPPED", 1, 1, 1, None, None),
            ("r4", "j", T0.date(), T0, T0, "SUCCESS", 1, 1, 1, None, None),
            ("r5", "j", T0.date(), T0, T0, "FAILED", 1, 1, 1, None, None),
        ],
        schemas.BATCH_RUNS,
    )
    ledger = quality.quality_ledger(runs, _extract(spark), _loads(spark), _registry(spark), b.rules(spark))
    got = {(r.run_id, r.check_name): (r.failed_records, r.status) for r in ledger.collect()}
    assert len(got) == 3 * 5 + 1
    assert got[("r1", "primary_key_unique")] == (2, "FAIL")
    assert got[("r1", "source_to_target_row_count")] == (3, "PASS")
    assert got[("r3", "source_to_target_row_count")] == (60, "FAIL")
    assert all(v == (0, "PASS") for (run, _), v in got.items() if run == "r4")
    assert got[("r5", "pipeline_completed")] == (1, "FAIL")


def test_violation_rows_agree_with_counts(spark):
    rows = quality.load_violation_rows(_loads(spark), _registry(spark)).collect()
    by_reason = {}
    for r in rows:
        by_reason.setdefault((r.run_id, r.reason), 0)
        by_reason[(r.run_id, r.reason)] += 1
    assert by_reason == {
        ("r1", "null_key"): 2,
        ("r1", "duplicate_key"): 3,
        ("r1", "status_not_accepted"): 3,
        ("r1", "unknown_provider"): 1,
        ("r2", "status_not_accepted"): 1,
    }


def test_checks_match_brute_force_on_random_rows(spark):
    from collections import Counter

    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up rows: few runs, keys and providers, so repeats and NULLs are frequent.
    row = st.tuples(
        st.sampled_from(["r1", "r2", "r3"]),
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.sampled_from([10, 11, 99])),
        st.one_of(st.none(), st.sampled_from(["CONFIRMED", "PENDING", "confirmed", " CANCELLED", ""])),
    )

    @settings(max_examples=5, deadline=None)
    @given(loads=st.lists(row, min_size=1, max_size=40), extract_runs=st.lists(st.sampled_from(["r1", "r2", "r4"]), max_size=20))
    def check(loads, extract_runs):
        df = spark.createDataFrame([(r, k, p, s, 1.0, "EUR", T0, T0) for r, k, p, s in loads], schemas.BOOKING_LOADS)
        ex = spark.createDataFrame([(r, i, 10, "pms", T0) for i, r in enumerate(extract_runs)], schemas.BOOKING_EXTRACT)
        runs = {r for r, *_ in loads}
        expected_null = {r: sum(1 for x in loads if x[0] == r and x[1] is None) for r in runs}
        keys = Counter((x[0], x[1]) for x in loads if x[1] is not None)
        expected_dup = {r: sum(n - 1 for (rr, _), n in keys.items() if rr == r) for r in runs}
        ok = {"CONFIRMED", "CANCELLED", "PENDING", "COMPLETED"}
        expected_bad = {r: sum(1 for x in loads if x[0] == r and x[3] not in ok) for r in runs}
        expected_fk = {r: sum(1 for x in loads if x[0] == r and x[2] is not None and x[2] not in (10, 11)) for r in runs}
        counts = Counter(extract_runs)
        loaded = Counter(x[0] for x in loads)
        expected_gap = {r: abs(counts[r] - loaded[r]) for r in set(counts) | set(loaded)}
        assert _counts(quality.check_key_not_null(df)) == expected_null
        assert _counts(quality.check_key_unique(df)) == expected_dup
        assert _counts(quality.check_accepted_values(df)) == expected_bad
        assert _counts(quality.check_foreign_key(df, _registry(spark))) == expected_fk
        assert _counts(quality.check_row_count(ex, df)) == expected_gap

    check()
