"""Streaming upserts: restarts, replayed batches and late files give the batch result."""

from __future__ import annotations

import datetime as dt

from steerage.sources import delivery as dl
from steerage.streaming import delivery_stream, scoring

HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def _file(name, received, lines):
    return [(name, i + 1, received, t) for i, t in enumerate([HEADER] + lines)]


def test_replays_match_a_single_merge(spark, tmp_path):
    # Made-up deliveries for the test: passenger 2 is corrected later, one file is late,
    # and one line is malformed.
    t0 = dt.datetime(2026, 1, 5, 8, 0, 0)
    files = [
        _file("delivery/2026-01-05/labelled_a_1.csv", t0, ['1,1,1,"A, Mr. B",male,30,0,0,T1,10,,S', '2,0,3,"C, Mr. D",male,40,0,0,T2,8,,S']),
        _file("delivery/2026-01-06/labelled_a_2.csv", t0 + dt.timedelta(days=1), ['2,0,3,"C, Mr. D",male,41,0,0,T2,8,,S', '3,1,2,"E, Mrs. F",female,abt 5,0,0,T3,9,,C']),
        _file("delivery/2026-01-04/labelled_a_0.csv", t0 + dt.timedelta(days=3), ['1,1,1,"A, Mr. B",male,31,0,0,T1,10,,S']),
    ]
    state = str(tmp_path / "state")
    run = delivery_stream.merge_batch(state)
    frames = [spark.createDataFrame(f, delivery_stream.LINES_SCHEMA) for f in files]
    for i, frame in enumerate(frames):
        run(frame, i)
    run(frames[1], 1)  # a replayed batch
    got = {r["PassengerId"]: r for r in delivery_stream.current_manifest(spark, state).collect()}
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    want = {r["PassengerId"]: r for r in dl.latest_per_passenger(dl.valid_rows(dl.parse_lines(everything))).collect()}
    assert got.keys() == want.keys() == {1, 2}
    for k in got:
        assert got[k].asDict() == want[k].asDict()
    assert got[2]["Age"] == 41.0 and got[1]["Age"] == 31.0
    q = delivery_stream.quarantine(spark, state).collect()
    assert [(r["line_no"], r["reason"]) for r in q] == [(3, "unparsable: Age")]


def test_many_files_a_batch_and_a_restart(spark, tmp_path):
    # Made-up deliveries: passenger 1 is delivered again after the restart, and passenger 9 by an older late file.
    t0 = dt.datetime(2026, 1, 5)
    unlabelled = HEADER.replace("Survived,", "")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")

    def land(name, day, line, header):
        rows = [(name, 1, t0 + dt.timedelta(days=day), header), (name, 2, t0 + dt.timedelta(days=day), line)]
        spark.createDataFrame(rows, delivery_stream.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    for number in range(1, 5):
        land(f"a{number}", number, f'{number},3,"A, Mr. B",male,30,0,0,T1,10,,S', unlabelled)
    land("a9", 9, '9,3,"A, Mr. B",male,30,0,0,T1,10,,S', unlabelled)
    assert delivery_stream.current_manifest(spark, state).count() == 0
    assert scoring.current_scores(spark, state).count() == 0
    for _ in range(2):
        delivery_stream.run_delivery_stream(spark, landing, state + "/rows", timeout_s=120)
        scoring.run_scoring_stream(spark, landing, state + "/scored", timeout_s=120)
        land("b1", 20, '1,1,"A, Mrs. B",female,30,0,0,T1,10,,S', unlabelled)
        land("b9", 0, '9,1,"A, Mrs. B",female,30,0,0,T1,10,,S', unlabelled)
    manifest = {r.PassengerId: (r.Sex, r.file_name) for r in delivery_stream.current_manifest(spark, state + "/rows").collect()}
    assert manifest == {1: ("female", "b1"), 9: ("male", "a9")} | {n: ("male", f"a{n}") for n in (2, 3, 4)}
    scores = {r.PassengerId: r.Survived for r in scoring.current_scores(spark, state + "/scored").collect()}
    assert scores == {1: 1, 2: 0, 3: 0, 4: 0, 9: 0}
    batches = spark.read.parquet(f"{state}/rows/lines").select("batch").distinct().count()
    assert batches == 2
