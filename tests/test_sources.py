"""File round trips, each in a fresh folder: CSV, JSON Lines, JSON arrays, convert-once."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from verso.operators import validate as va
from verso.plans import ingest
from verso.schemas import ARTIST, SONG_TOKEN
from verso.sources import store
from verso.sources.csv import read_csv, write_csv


def fresh():
    return tempfile.mkdtemp(prefix="verso-io-")


# Made-up artist rows for the test: commas, quotes, newlines, empty vs null, non-ASCII.
ARTISTS = [
    (1, "Plain"), (2, ""), (3, None), (4, 'Say "hi", then\nleave'), (5, "Ünïcødé 漢字"),
    (5, "Ünïcødé 漢字"), (None, "no id"), (6, " padded "), (7, "x" * 300),
]


def test_csv_round_trip_keeps_values(spark):
    d = fresh()
    src = spark.createDataFrame(ARTISTS, ARTIST)
    write_csv(src, f"{d}/artist.csv")
    got = ingest.load_search_table(spark, f"{d}/artist.csv", "artist", f"{d}/artist.parquet")
    assert sorted(got.collect(), key=str) == sorted(src.collect(), key=str)


@pytest.mark.parametrize("bad", ["1,ok\n2\n", "1,ok\nx,y\n"])
def test_csv_malformed_row_fails_and_leaves_no_target(spark, bad):
    d = fresh()
    with open(f"{d}/bad.csv", "w") as f:
        f.write(bad)
    with pytest.raises(Exception):
        ingest.load_search_table(spark, f"{d}/bad.csv", "artist", f"{d}/artist.parquet")
    assert not os.path.exists(f"{d}/artist.parquet")


def test_csv_header_and_types(spark):
    d = fresh()
    with open(f"{d}/labels.csv", "w") as f:
        f.write('Input_id,labeldem,labelgop,labeldjt\n"abc1234",-1,0,1\n"abc1234",-99,-99,-99\n')
    got = ingest.convert_labels(spark, f"{d}/labels.csv", f"{d}/labels.parquet")
    assert [tuple(r) for r in got.orderBy("labeldem").collect()] == [("abc1234", -99, -99, -99), ("abc1234", -1, 0, 1)]
    assert dict(got.dtypes)["labeldem"] == "int"


def test_type_faults_stop_a_strict_load(spark):
    d = fresh()
    texts = {"artist": '1,"a"\n7x,"b"\n7x,"9x"\n,"c"\n"","d"\n', "song": '9223372036854775807,-3,"s","/"\n9223372036854775808,1.0,"s","/"\n 5,1e3,,\n', "song_token": '1,"love",\n2,"x",3\n'}
    for name, text in texts.items():
        with open(f"{d}/{name}.csv", "w") as f:
            f.write(text)
    files = {name: f"{d}/{name}.csv" for name in texts}
    got = sorted(map(tuple, ingest.type_faults(spark, files).collect()))
    assert got == [("artist", "artist_id", "", 1), ("artist", "artist_id", "7x", 2), ("song", "artist_id", "1.0", 1), ("song", "artist_id", "1e3", 1),
                   ("song", "song_id", " 5", 1), ("song", "song_id", "9223372036854775808", 1)]
    with pytest.raises(va.ConstraintViolation):
        ingest.load_search_files(spark, files, f"{d}/out")
    assert not os.path.exists(f"{d}/out")
    loaded = ingest.load_search_files(spark, {"song_token": files["song_token"]}, f"{d}/out")
    assert loaded["song_token"].count() == 2


def test_versioned_store_reads_only_committed(spark):
    d = fresh()
    v1 = store.write_version(spark, d, {"t": spark.range(2)})
    # An unfinished version (no marker) stays invisible.
    spark.range(5).write.parquet(store.new_version(d) + "/t")
    assert store.current_version(spark, d) == v1
    v2 = store.write_version(spark, d, {"t": spark.range(7)})
    assert store.current_version(spark, d) == v2
    assert store.read_current(spark, d, "t").count() == 7


def test_song_token_csv_keeps_case_and_punctuation(spark):
    d = fresh()
    src = spark.createDataFrame([(1, "Love", 2), (1, "love", 1), (2, "rain!", None), (3, "don't", 0)], SONG_TOKEN)
    write_csv(src, f"{d}/t.csv")
    got = read_csv(spark, f"{d}/t.csv", SONG_TOKEN)
    assert sorted(got.collect(), key=str) == sorted(src.collect(), key=str)


def test_a_csv_file_is_split_unless_a_field_spans_lines(spark):
    d = fresh()
    rows = [(i, f'say "{i}", \r{"" if i else "then leave"}') for i in range(3000)]
    write_csv(spark.createDataFrame(rows, ARTIST).coalesce(1), f"{d}/a.csv")
    write_csv(spark.createDataFrame([*rows, (9999, "two\nlines")], ARTIST).coalesce(1), f"{d}/b.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        split, whole = (read_csv(spark, f"{d}/{name}.csv", ARTIST) for name in "ab")
        assert split.rdd.getNumPartitions() > 4 and whole.rdd.getNumPartitions() == 1
        assert sorted(map(tuple, split.collect())) == rows and sorted(map(tuple, whole.collect())) == [*rows, (9999, "two\nlines")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
