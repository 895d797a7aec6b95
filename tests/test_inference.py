"""Genre suggestions: held-out accuracy where channels specialise, and a single unmapped title."""

import datetime as dt

from tests.builders import peeks_rows, tables
from tests.conftest import data_dir
from viewerlens import schemas
from viewerlens.plans import inference
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import load_tables


def _specialised(spark):
    # Made-up platform: channel g streams five titles, all of genre g; genre 0 has the most titles.
    spec, games, genres = {}, [], []
    gid = 0
    for ch in range(1, 7):
        g = (ch - 1) % 3
        parts = []
        for k in range(5 + (3 if g == 0 else 0)):
            gid += 1
            games.append((gid, f"T{gid}"))
            genres.append((f"T{gid}", f"G{g}"))
            parts.append((gid, 10, 20))
        spec[ch] = parts
    channels = [(ch, f"c{ch}", "en") for ch in spec]
    return tables(spark, peeks_rows(spec), channels, games, genres)


def test_held_out_accuracy_where_channels_specialise(spark):
    r = inference.genre_inference_accuracy(_specialised(spark), ScoringSettings()).collect()[0]
    assert r.titles == 36
    assert r.accuracy == 1.0 and r.majority_rate < 0.5


def test_accuracy_report_on_the_tables(spark):
    r = inference.genre_inference_accuracy_query(spark, data_dir("sf0.01")).collect()[0]
    assert r.titles > 0 and 0.0 <= r.accuracy <= 1.0 and 0.0 <= r.majority_rate <= 1.0


def test_unmapped_title_takes_its_channels_genre(spark):
    # Made-up channels: 1 and 2 stream racing titles and the unmapped "New"; 3 streams a puzzle.
    spec = {1: [(1, 10, 50), (3, 10, 10)], 2: [(2, 10, 40), (3, 10, 5)], 3: [(4, 10, 60)]}
    games = [(1, "Kart"), (2, "Rally"), (3, "New"), (4, "Blocks")]
    t = tables(spark, peeks_rows(spec), [(1, "a", "en"), (2, "b", "en"), (3, "c", "en")], games,
               [("Kart", "Racing"), ("Rally", "Racing"), ("Blocks", "Puzzle")])
    rows = inference.genre_inference(t, ScoringSettings()).collect()
    assert [(r.title, r.suggested_genre, r.channels) for r in rows] == [("New", "Racing", 2)]
    assert rows[0].confidence > 0.5


def test_learns_from_channels_that_keep_to_a_genre(spark):
    folder = data_dir("sf0.01")
    t = load_tables(spark, folder)
    t = t.replace(stream_peeks=spark.read.schema(schemas.STREAM_PEEKS).parquet(f"{folder}/specialist_peeks.parquet"))
    r = inference.genre_inference_accuracy(t, ScoringSettings().with_as_of(dt.date(2023, 12, 17))).collect()[0]
    assert r.accuracy > 0.7 > 2 * r.majority_rate
