"""Seeded generator for edge-case input tables. All values, including the corrupted ones, are synthetic."""

import json
import random
from datetime import timedelta, timezone

from tests.support.tables import (
    timestamp_at,
    make_audit,
    make_fetch,
    item,
    observation,
    make_snapshot_file,
    make_video,
)

DAYS = 32

_MARKETS = ["US", "GB", "CA", "IN", "us", "X 1"]
# The last two IDs sort differently by code point than by UTF-16 code unit.
_VIDEOS = [
    *(f"v{number}" for number in range(60)),
    "V1",
    "v1 ",
    "",
    "vＡ",
    "v\U0001f600",
]
_CHANNELS = [
    None,
    "",
    "Alpha",
    "alpha",
    "Alpha ",
    "Ａ",
    "\U0001f600",
    *(f"Channel {n}" for n in range(9)),
]
_CATEGORIES = [
    None,
    "",
    " ",
    "Unknown",
    " UNKNOWN\t",
    "All",
    "tunes",
    *(f"Kind {n}" for n in range(9)),
]
_TITLES = [None, "", 'LIVE, "uncut"\nnow', "Olive oil", " delivery ", "Plain", "Été"]
_JUNK_COUNTS = [
    None,
    "",
    "n/a",
    "1,204",
    " 7",
    "7\n",
    "+7",
    "1e3",
    "1.0",
    "٣",
    "1234567890123456",
]
_JUNK_TIMES = [
    None,
    "",
    "pending",
    "2025-02-30T06:00:00Z",
    "2025-01-07T24:00:00Z",
    "2025-01-07T06:00:00",
]
_JUNK_DATES = [None, "", "2025-13-01", "0000-00-00", "2025-1-7", "2025-01-07 "]


def make_edge_case_tables(seed=7):
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "chart_observations": _observations(rng),
        "snapshot_files": _files(rng),
        "chart_fetches": _generate_fetches(rng),
        "channel_lookups": _generate_lookups(rng),
        "video_categories": [
            {"category_id": "1", "title": "Tunes"},
            {"category_id": "2", "title": "Skits"},
        ],
        "run_audits": _generate_audits(rng),
    }


def _maybe_replace(rng, value, replacements, probability=0.06):
    return rng.choice(replacements) if rng.random() < probability else value


def _random_count(rng, range_size, base=0):
    return _maybe_replace(
        rng,
        str(base + rng.randrange(range_size)),
        [*_JUNK_COUNTS, "0", "-5", "007"],
        0.1,
    )


def _random_chart_entry(rng, video_id):
    video_index = _VIDEOS.index(video_id)
    published_at = timestamp_at(-24 * (video_index % 40) - 1).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )
    entry = make_video(
        video_id,
        views=(
            _random_count(rng, 4000)
            if video_index % 16
            else 3_000_000_000 + rng.randrange(4000)
        ),
        likes=_random_count(rng, 40),
        comments=_random_count(rng, 4),
        title=_maybe_replace(rng, _TITLES[video_index % len(_TITLES)], _TITLES, 0.2),
        channel_id=_maybe_replace(rng, f"ch{video_index % 14}", [None, ""]),
        channel_title=_CHANNELS[video_index % 11],
        category_id=_maybe_replace(rng, str(video_index % 3), [None, " 1"]),
        published_at=_maybe_replace(rng, published_at, _JUNK_TIMES),
        description=rng.choice([None, "short", "\U0001f600" * 310]),
        tags=rng.choice([None, [], [None], ["a|b", None, ""]]),
    )
    return _maybe_replace(
        rng, entry, [{**entry, "snippet": None}, {**entry, "statistics": None}], 0.03
    )


def _random_observation(rng, video_id, hours, market):
    video_index = _VIDEOS.index(video_id)
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 330, -480])))
    row = observation(
        _random_chart_entry(rng, video_id),
        rank=_maybe_replace(
            rng, rng.randrange(1, 100, 7), [None, 0, -1, 10, 11, 50, 51, 100, 101], 0.15
        ),
        region=market,
        fetch_timestamp=_maybe_replace(
            rng, timestamp_at(hours).astimezone(tz).isoformat(), _JUNK_TIMES
        ),
        fetch_date=_maybe_replace(
            rng, timestamp_at(hours).date().isoformat(), [*_JUNK_DATES, "2025-01-09"]
        ),
        category_name=_maybe_replace(
            rng, _CATEGORIES[video_index % len(_CATEGORIES)], _CATEGORIES
        ),
        channel_name=_maybe_replace(rng, _CHANNELS[video_index % 15], _CHANNELS),
        channel_subscriber_count=_random_count(rng, 6),
        channel_view_count=_random_count(rng, 900, base=3_000_000_000),
        schema_version=rng.choice(["1.0", "legacy"]),
    )
    if hours < 24:
        row |= dict.fromkeys(
            name for name in row if name.startswith(("category_", "channel_"))
        )
    # One market never has channel IDs.
    return {**row, "snippet": None} if market == "X 1" else row


def _observations(rng):
    rows = []
    for market in _MARKETS:
        hours = rng.choice([0, 0.25, 100])
        while hours < 24 * DAYS:
            start = int(hours / (24 * DAYS) * (len(_VIDEOS) - 8))
            candidates = [
                video_id
                for video_id in _VIDEOS[start : start + 9]
                if _is_listed_in(video_id, market)
            ]
            rows += [
                _random_observation(rng, video_id, hours, market)
                for video_id in candidates
                if rng.random() < 0.6
            ]
            hours += rng.choice([0.5, 6, 6, 6, 6, 9, 12, 15, 21, 50])
    rows += rng.choices(rows, k=40)
    skewed_hours = [240] * 100 + [hours / 4 for hours in range(900, 1100)]
    rows += [
        _random_observation(rng, "v20", rng.choice(skewed_hours), "US")
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return rows


def _is_listed_in(video_id, market):
    """Return whether a video is listed in a market. One third of the videos are limited to a single market."""
    video_index = _VIDEOS.index(video_id)
    return video_index % 3 > 0 or _MARKETS[video_index // 3 % len(_MARKETS)] == market


def _files(rng):
    files = []
    for file_index in range(24):
        hours, market = rng.choice([6, 240, 700, 770, 776, 782]), rng.choice(_MARKETS)
        items = [
            item(
                _maybe_replace(rng, video_id, [None]),
                hours,
                rank=rng.choice([rank, str(rank), "x", 2**31]),
                region=market,
                views=_maybe_replace(
                    rng, _random_count(rng, 5000), [12, {"a": 1}], 0.2
                ),
            )
            for rank, video_id in enumerate(["v20", *rng.choices(_VIDEOS, k=4)], 1)
        ]
        valid_body = json.dumps({"metadata": {"schema_version": "1.0"}, "items": items})
        body_variants = [
            valid_body[:-9],
            json.dumps(items),
            json.dumps({"items": items}, indent=1),
            '{"items": []}',
            "",
        ]
        partition_path = f"{timestamp_at(hours):year=%Y/month=%m/day=%d}/region={market}/window={hours % 24 // 6 * 6:02}"
        extension = _maybe_replace(rng, "json", ["json.tmp", "JSON"], 0.15)
        files.append(
            make_snapshot_file(
                f"{partition_path}/{file_index}.{extension}",
                _maybe_replace(rng, valid_body, body_variants, 0.4),
            )
        )
    return files + files[:4]


def _generate_fetches(rng):
    fetches = []
    for fetch_id in range(60):
        videos = [
            _random_chart_entry(rng, video_id)
            for video_id in ["v20", *rng.sample(_VIDEOS[40:], 2)]
        ]
        invalid_video_lists = [
            None,
            [],
            [*videos, None],
            [*videos, videos[0]],
            [{**videos[0], "id": None}],
        ]
        fetches.append(
            make_fetch(
                fetch_id,
                rng.choice([240, 770, 776, 783, 790, 790.5, 792, 799.000001]),
                region=rng.choice(_MARKETS),
                run=f"run{fetch_id // 3}",
                http_status=_maybe_replace(rng, 200, [403, 500], 0.1),
                retry_count=rng.randrange(4),
                videos=_maybe_replace(rng, videos, invalid_video_lists, 0.15),
            )
        )
    return fetches + fetches[::5]


def _generate_lookups(rng):
    lookups = [
        {
            "fetch_id": fetch_id,
            "channel_id": f"ch{channel_index}",
            "title": rng.choice(_CHANNELS),
            **{
                name: _random_count(rng, 500)
                for name in ("subscriber_count", "view_count", "video_count")
            },
        }
        for fetch_id in range(60)
        for channel_index in range(11)
    ]
    return lookups + lookups[::3]


def _generate_audits(rng):
    return [
        make_audit(
            f"run{run_index}",
            rng.randrange(700, 820, 6),
            rng.choice(["SUCCESS", "SUCCESS", "FAILED", "success"]),
            records_written=rng.choice([100, 100, 0, None]),
            retry_count=rng.choice([0, 0, 2, None]),
            error_type=rng.choice([None, "", "UNKNOWN", "HttpError", "httperror"]),
        )
        for run_index in range(50)
    ]
