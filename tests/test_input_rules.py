"""Input rules, resets and streams on small made-up rows."""

import json

from pyspark.sql import functions as F

from tunestar import jobs
from tunestar.functions.columns import is_valid_user_id
from tunestar.plans import loads
from tunestar.schemas import LOG_RAW


def _event(ts, user="42", gender="F", **more):
    row = dict.fromkeys(LOG_RAW.fieldNames()) | {"page": "NextSong", "userId": user, "gender": gender, "ts": ts, "level": "free",
                                                 "sessionId": 1, "itemInSession": 0, "auth": "Logged In", "method": "PUT", "status": 200}
    return row | more


def _write(path, *events):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps(e) + "\n" for e in events))


def test_user_ids_end_where_their_digits_end(spark):
    rows = [("42",), ("42\n",), ("42\r\n",), (" 42",), ("",), (None,)]
    got = spark.createDataFrame(rows, "id string").select(is_valid_user_id("id")).collect()
    assert [r[0] for r in got] == [True] + [False] * 5


def test_counting_matches_builds_no_fact_ids(spark, data_root):
    counted = jobs.count_matched_plays(spark, f"{data_root}/sf0.001")
    assert "md5" not in counted._jdf.queryExecution().optimizedPlan().toString()
    facts = jobs.build_songplays(spark, f"{data_root}/sf0.001")
    assert counted.first().asDict() == {"plays": facts.count(), "matched_plays": facts.where("song_id is not null").count()}
