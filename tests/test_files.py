"""Round-trip tests for saved files. The edge-case names and labels are synthetic."""

import itertools

import pytest

from tests.awkward_tables import NODE_NAMES
from tests.brute_force import create_df
from tiescape.sources.csv_files import (
    read_label_entries,
    read_label_file,
    write_label_file,
)
from tiescape.sources.map_folder import CsvTable, MapFolder

SPECIAL_CHARS = "a ,;\"'\\#\t\r\n\x00\N{HERB}\N{ZERO WIDTH NO-BREAK SPACE}"
TEXTS = [None, "name", "042", "looks\n2;like\r\n\\3;entries", *NODE_NAMES]
TEXTS += [
    "".join(text)
    for size in range(5)
    for text in itertools.product(SPECIAL_CHARS, repeat=size)
]


def test_csv_round_trips_any_text_and_overwrites_existing_data(spark, tmp_path):
    table = CsvTable(spark, str(tmp_path / "names"), "node bigint, name string")
    table.write(create_df(spark, node=[-1], name=["earlier"]))
    result_df = table.write(create_df(spark, node=range(len(TEXTS)), name=TEXTS))
    assert sorted(result_df.collect()) == list(enumerate(TEXTS))


def test_label_file_round_trips_any_label_in_order(spark, tmp_path):
    path = str(tmp_path / "labels.txt")
    labels_df = create_df(spark, community=range(len(TEXTS)), community_label=TEXTS)
    write_label_file(labels_df.repartition(3), "community", path)
    assert read_label_file(spark, path).collect() == [
        (i + 2, i, v) for i, v in enumerate(TEXTS)
    ]


def test_label_file_tolerates_manual_edits(spark, tmp_path):
    path = tmp_path / "labels.txt"
    template_df = create_df(spark, community=[7], community_label=["label0"])
    write_label_file(template_df, "community", str(path))
    assert path.read_text() == "community;community_label\n7;label0\n"
    edited_text = (
        "community;community_label\r\n 7;Night owls\r\n\r\nseven;typo\r\n8\r\n"
    )
    path.write_bytes(edited_text.encode("utf-8-sig"))
    actual = [row[1:] for row in read_label_file(spark, str(path)).collect()]
    assert actual == [(7, "Night owls"), (None, "typo"), (8, None)]


def test_large_label_file_is_written_as_single_ordered_file(spark, tmp_path):
    labels_df = spark.range(100_100).selectExpr(
        "id AS community", "'x' AS community_label"
    )
    write_label_file(labels_df, "community", str(tmp_path / "labels.txt"))
    entries_df = read_label_entries(spark, str(tmp_path / "labels.txt"))
    assert entries_df.filter("line_no = community + 2").count() == 100_100
    assert [path.name for path in tmp_path.iterdir()] == ["labels.txt"]


def test_csv_round_trips_coordinates_without_precision_loss(spark, tmp_path):
    x = [0.1 + 0.2, -1e-300, 1.7e308, float("inf"), float("-inf"), float("nan"), None]
    layout_df = create_df(spark, node=range(len(x)), x=x, y=x)
    assert repr(
        sorted(MapFolder(spark, str(tmp_path)).layout.write(layout_df).collect())
    ) == repr(layout_df.collect())


def test_csv_header_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "layout").mkdir()
    (tmp_path / "layout" / "part.csv").write_text("node,y,x\n1,2.0,3.0\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        MapFolder(spark, str(tmp_path)).layout.read().collect()
