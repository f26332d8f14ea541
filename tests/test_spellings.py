"""One member for each name, however it is spelled."""

from petrostar.plans import loads, spellings
from petrostar.sources.star import read_spellings, read_star
from tests.conftest import feed_frames


def _sale(country, product, sale):
    return {"year": 2010, "petroleum_product": product, "country": country, "sale": sale}


def test_spellings_merge_once_and_guide_later_loads(spark, tmp_root):
    # Made-up names: one country in four spellings, one composed and one decomposed letter, and a missing name.
    feed = {1: [_sale("Norway", "Petrol", 1), _sale(" norway", "petrol", 2), _sale(None, "Öl", 4)],
            2: [_sale("NORWAY", "Öl", 8), _sale("", "Petrol", 16)],
            3: [_sale("NORWAY", "PETROL ", 32), _sale("norway ", "Gas", 64)]}
    lines, batches = feed_frames(spark, feed)

    def members():
        return sorted(map(tuple, spellings.merged_members(spark, tmp_root).collect()), key=str)

    first = spellings.load_and_merge(spark, lines.where("batch_id < 3"), batches, tmp_root)
    expected = [("country", "", 1, 1, 16), ("country", "Norway", 3, 3, 11), ("country", None, 1, 1, 4),
                ("product", "Petrol", 2, 3, 19), ("product", "Öl", 2, 2, 12)]
    assert sorted(map(tuple, first.collect()), key=str) == sorted(expected, key=str)
    spellings.merge_spellings(spark, tmp_root)
    assert members() == sorted(expected, key=str)
    # A known spelling finds its member, a new one waits for the next merge.
    loads.load_append(spark, lines.where("batch_id = 3"), batches, tmp_root)
    assert sorted(str(r.country) for r in read_star(spark, tmp_root).countries.collect()) == ["", "None", "Norway", "norway "]
    spellings.merge_spellings(spark, tmp_root)
    assert ("country", "Norway", 4, 5, 107) in members() and ("product", "Petrol", 3, 4, 51) in members()
    assert read_spellings(spark, tmp_root).count() == 12
