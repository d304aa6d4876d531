"""Semicolon-separated text input, and laws that hold for any feed (property tests)."""

import datetime
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metrolens.operators import activity as act
from metrolens.operators import network, scores
from metrolens.sources.feeds import (
    OD_TEXT_HEADERS,
    RAW_OD_SCHEMA,
    clean_od,
    read_delimited_feed,
    window_rows,
)
from tests.test_golden import raw_od_frame


def test_semicolon_text_binds_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="od-text-")
    # Made-up delivery: columns reordered, an extra column, a quoted name holding ';',
    # a count written as 10.0, a slash date and a bad count.
    text = (
        'Ridership;Destination Station;Extra;Date;Origin Station;Hour\n'
        '10.0;B;x;2025-08-04;A;8\n'
        '5;"M.G. Road; East";y;2025/08/05;A;9\n'
        'NA;B;z;2025-08-06;A;10\n'
    )
    with open(os.path.join(folder, "od_r001_20250806_1.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    raw = read_delimited_feed(spark, folder, OD_TEXT_HEADERS, RAW_OD_SCHEMA)
    assert [(f.name, f.dataType) for f in raw.schema] == [(f.name, f.dataType) for f in RAW_OD_SCHEMA]
    got = sorted(
        (r.date.isoformat(), r.hour, r.from_station, r.to_station, r.ridership, r.source_file)
        for r in clean_od(raw).collect()
    )
    assert got == [
        ("2025-08-04", 8, "A", "B", 10, "od_r001_20250806_1.csv"),
        ("2025-08-05", 9, "A", "M.G. Road; East", 5, "od_r001_20250806_1.csv"),
    ]


names = st.sampled_from(["A", "B", "C", "D ", "d", "Ünter"])
days = st.integers(min_value=0, max_value=60).map(lambda n: (datetime.date(2025, 8, 1) + datetime.timedelta(n)).isoformat())
od_row = st.tuples(days, st.integers(0, 24), names, names, st.integers(0, 40).map(float))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(od_row, min_size=1, max_size=30), st.integers(1, 5))
def test_row_order_and_partitioning_change_nothing(spark, rows, parts):
    base = window_rows(clean_od(raw_od_frame(spark, rows))).drop("source_file", "loaded_at")
    shuffled = window_rows(clean_od(raw_od_frame(spark, list(reversed(rows))).repartition(parts)))
    shuffled = shuffled.drop("source_file", "loaded_at")
    a = sorted(tuple(r) for r in scores.directionality(act.station_activity(base)).collect())
    b = sorted(tuple(r) for r in scores.directionality(act.station_activity(shuffled)).collect())
    assert a == b
