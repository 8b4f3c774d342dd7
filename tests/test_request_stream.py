"""Search requests answered as they arrive."""

import json

from verso.operators import search as sr
from verso.streaming import requests as sq


def test_each_request_is_answered_once_from_a_stored_batch(spark, tmp_path, monkeypatch):
    index = spark.createDataFrame([("rain", 1, 0.5), ("rain", 2, 0.7), ("sun", 1, 0.2)], "token string, song_id bigint, tfidf double")
    searched, search = [], sr.search

    def watched(index, requests):
        searched.append(requests.inputFiles())
        return search(index, requests)

    monkeypatch.setattr(sr, "search", watched)
    source, out, checkpoint = (str(tmp_path / d) for d in ("source", "out", "checkpoint"))
    (tmp_path / "source").mkdir()
    request = lambda query_id, query, mode: json.dumps({"query_id": query_id, "query": query, "mode": mode, "requested_at": "2024-05-01T10:00:00Z"})
    for name, lines in {"a": [request(1, "rain", "or")], "b": [request(1, "rain", "or"), request(2, "sun rain", "and")]}.items():  # made up for the test
        (tmp_path / "source" / f"{name}.json").write_text("\n".join(lines))
        sq.answer(spark, source, index, out, checkpoint)  # the second call is a restart
    found = {(r.query_id, r["rank"], r.song_id, r.total) for r in sq.answers(spark, out).collect()}
    assert found == {(1, 1, 2, 2), (1, 2, 1, 2), (2, 1, 1, 1)}
    assert sq.answers(spark, out).count() == 3
    assert len(searched) == 2 and all(searched)  # a plain table, which reads don't compute anew
