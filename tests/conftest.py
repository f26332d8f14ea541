import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("petrostar-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="petrostar-test-ck-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_root():
    return tempfile.mkdtemp(prefix="petrostar-test-")


LINES_SCHEMA = "batch_id BIGINT, position BIGINT, body STRING"
BATCHES_SCHEMA = ("batch_id BIGINT, source STRING, file_name STRING, extracted_at TIMESTAMP_NTZ, "
                  "landed_at TIMESTAMP_NTZ, declared_records BIGINT")


def feed_frames(spark, batches, unlisted=()):
    """Landed lines and a manifest from ``{batch_id: [record or raw text]}``.

    Dicts are serialised to JSON; strings are landed as they are.  Batches
    land one hour apart in key order; ``unlisted`` batches get no manifest row.
    """
    lines, manifest = [], []
    start = datetime(2024, 1, 1)
    for i, (batch_id, items) in enumerate(batches.items()):
        for pos, item in enumerate(items):
            body = item if isinstance(item, str) else json.dumps(item, ensure_ascii=False)
            lines.append((batch_id, pos, body))
        if batch_id not in unlisted:
            t = start + timedelta(hours=i)
            manifest.append((batch_id, "provider_01", f"landing/file_{batch_id}.json", t, t, len(items)))
    return (spark.createDataFrame(lines, LINES_SCHEMA),
            spark.createDataFrame(manifest, BATCHES_SCHEMA))


# The golden feed: invented records covering the 2010/2011 boundary, years
# outside both labels, zero and negative sales, a duplicate record, a product
# without positive sales and ties at both ranking cuts.
GOLDEN = [
    {"year": "2007", "petroleum_product": "Petrol", "country": "Aland", "sale": 100},
    {"year": "2010", "petroleum_product": "Petrol", "country": "Borea", "sale": 201},
    {"year": "2011", "petroleum_product": "Petrol", "country": "Aland", "sale": 0},
    {"year": "2014", "petroleum_product": "Petrol", "country": "Cyra", "sale": 300},
    {"year": "2008", "petroleum_product": "Diesel", "country": "Borea", "sale": 50},
    {"year": "2009", "petroleum_product": "Diesel", "country": "Dorn", "sale": -20},
    {"year": "2012", "petroleum_product": "Diesel", "country": "Cyra", "sale": 70},
    {"year": "2012", "petroleum_product": "Diesel", "country": "Cyra", "sale": 70},
    {"year": "2006", "petroleum_product": "Kerosene", "country": "Elva", "sale": 40},
    {"year": "2015", "petroleum_product": "Kerosene", "country": "Elva", "sale": 60},
    {"year": "2013", "petroleum_product": "LPG", "country": "Fenn", "sale": 0},
    {"year": "2011", "petroleum_product": "Diesel", "country": "Dorn", "sale": 31},
]

# A second invented delivery: one known member of each kind and new ones.
SECOND_BATCH = [
    {"year": "2014", "petroleum_product": "Petrol", "country": "Borea", "sale": 9},
    {"year": "2016", "petroleum_product": "Bitumen", "country": "Gale", "sale": 500},
    {"year": "2007", "petroleum_product": "Diesel", "country": "Gale", "sale": 5},
]
