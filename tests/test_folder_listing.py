"""A live folder lists like a landed-object table, and discovery applies the same name rules."""

import os

from kahu.operators import landing as L
from kahu.sources.landing import folder_listing
from kahu.workspace import fresh_dir


def test_folder_listing_and_discovery(spark):
    folder = fresh_dir(spark, "test-landing-folder").replace("file:", "")
    # Made-up object names for the test, following the landing folder's naming rules.
    names = ["data_20250101_120000.csv", "data_2025/part-1.csv", "data/data_1.csv", "data_1.CSV", "other.csv", "data_2.json"]
    for name in names:
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w") as out:
            out.write("bicycle\n0\n")
    listing = folder_listing(spark, folder, "crash-landing-zone")
    assert sorted(r.name for r in listing.collect()) == sorted(names)
    assert all(r.size_bytes == 10 for r in listing.collect())
    found = sorted(r.name for r in L.discover(listing).collect())
    assert found == ["data_2025/part-1.csv", "data_20250101_120000.csv"]


def test_announcer_on_a_live_folder_announces_new_files_once(spark):
    from kahu.sources.landing import folder_listing_stream
    from kahu.streaming import loaders as LD
    from kahu.streaming.io import read_batches

    folder = fresh_dir(spark, "test-live-folder").replace("file:", "")
    run = fresh_dir(spark, "test-live-announce")
    os.makedirs(f"{folder}/data", exist_ok=True)

    def land(name):
        with open(f"{folder}/{name}", "w") as out:
            out.write("bicycle\n")

    def announce():
        LD.announce_new_files(
            spark, folder_listing_stream(spark, folder, "crash-landing-zone"), f"{run}/out", f"{run}/flags", f"{run}/ck"
        )
        return sorted(r.name for r in read_batches(spark, f"{run}/out", LD.OUTBOX_SCHEMA).collect())

    # Made-up object names for the test.
    land("data_1.csv")
    land("data/data_2.csv")
    assert announce() == ["data_1.csv"]
    land("data_3.csv")
    land("notes.txt")
    assert announce() == ["data_1.csv", "data_3.csv"]
    assert announce() == ["data_1.csv", "data_3.csv"]
