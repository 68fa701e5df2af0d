"""Price alerts from a stream that is stopped and restarted, with late and repeated snapshots."""

import datetime
import random

from vicinity.session import scratch_path
from vicinity.sources.schemas import LISTINGS_RAW
from vicinity.streaming import jobs

#: Made-up prices, some of them no price at all.
PRICES = ["$100.00", "$80.00", "$81.00", "$64.99", "$1,250.00", "$0.00", "free", None]


def alerts(snapshots):
    """What the alert table should hold once these (id, scrape_id, price) have arrived."""
    found = set()
    for listing in {s[0] for s in snapshots}:
        prices = [(scrape, int(float(p.replace("$", "").replace(",", "")))) for i, scrape, p in sorted(
            s for s in set(snapshots) if s[2] not in (None, "free")) if i == listing]
        prices = [p for p in prices if p[1] > 0]
        for (_, old), (scrape, new) in zip(prices, prices[1:]):
            if 100 * new <= 80 * old:
                found.add((listing, scrape, old, new))
    return found


def test_late_snapshots_change_earlier_alerts(spark):
    rng = random.Random(4)
    snapshots = [(i, scrape, rng.choice(PRICES)) for i in range(40) for scrape in range(rng.randint(1, 7))]
    snapshots = rng.sample(snapshots, len(snapshots)) + snapshots[:30]
    feed, root = scratch_path(spark, "feed"), scratch_path(spark, "streams")
    arrived, seen = [], []
    for start in range(0, len(snapshots), 45):
        part = snapshots[start : start + 45]
        rows = [
            {"id": i, "scrape_id": s, "last_scraped": datetime.date(2024, 1, 1 + s), "price": p} for i, s, p in part
        ]
        rows = [tuple(r.get(f.name) for f in LISTINGS_RAW) for r in rows]
        spark.createDataFrame(rows, LISTINGS_RAW).coalesce(1).write.mode("append").parquet(feed)
        arrived += part
        # Each call starts the stream again from its checkpoint.
        found = jobs.stream_price_drops(spark, feed, root).collect()
        assert all(r["last_scraped"].day == r["scrape_id"] + 1 for r in found)
        seen.append({(r["id"], r["scrape_id"], r["old_price"], r["new_price"]) for r in found})
        assert len(found) == len(seen[-1]) and seen[-1] == alerts(arrived)
    assert any(before - after for before, after in zip(seen, seen[1:]))  # some alert was withdrawn
