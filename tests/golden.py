"""A small hand-computed landing folder: six rated tokens and eight pools over two days.

All names, addresses and figures are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from yieldlens.sources import schemas
from yieldlens.sources.landed import STAGED_POOLS

DAY1 = dt.date(2024, 1, 31)
DAY2 = dt.date(2024, 2, 1)

# token: (address, price change on every horizon, market cap)
TOKENS = {
    "A": ("0xa", 1.0, 1e10),
    "B": ("0xb", -5.0, 1e9),
    "C": ("0xc", 10.0, 1e8),
    "D": ("0xd", -20.0, 1e7),
    "E": ("0xe", 50.0, 1e6),
    "F": ("0xf", -50.0, 1e6),
}
ERROR_TOKEN = "0xx"

# pool: (symbol, tvl, apy, base, reward, token letters or None)
POOLS = {
    "p1": ("USDC", 5e6, 6.0, 2.0, 4.0, ["A", "B"]),
    "p2": ("DAI", 2e6, 8.0, None, None, ["C", "X"]),
    "p3": ("USDT", 3e6, 5.0, 3.0, None, ["X"]),
    "p4": ("USDT", 4e6, 3.0, 3.0, None, None),
    "p5": ("USDC", 2e6, 4.0, None, 4.0, ["D", "E", "F"]),
    "p6": ("USDC", 1e6, 4.0, 4.0, None, ["A"]),
    "p7": ("usdc", 2e6, 4.0, 4.0, None, ["A"]),
    "p8": ("DAI", 2e6, 0.0, 0.0, None, ["A"]),
}
# pool: (number of history points, days between points)
HISTORY = {"p1": (100, 1), "p2": (10, 2), "p3": (1, 1), "p4": (1, 1), "p5": (1, 1)}


def _address(letter: str) -> str:
    return ERROR_TOKEN if letter == "X" else TOKENS[letter][0]


def _fetch(day: dt.date, hour: int = 3) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour))


def feed_rows(days=(DAY1, DAY2)):
    rows = []
    for day in days:
        for pool, (symbol, tvl, apy, base, reward, letters) in POOLS.items():
            tokens = None if letters is None else [_address(x) for x in letters]
            rows.append((pool, _fetch(day), "success", "Ethereum", "proj", symbol, tvl, apy, base, reward,
                         tokens, None))
    return rows


def point_rows(days=(DAY1, DAY2)):
    rows = []
    for pool, (n, step) in HISTORY.items():
        for i in range(1, n + 1):
            when = DAY1 - dt.timedelta(days=step * (n - i))
            rows.append((pool, _fetch(DAY1), "success", f"{when.isoformat()}T00:00:00.000Z",
                         1000.0 * i, i / 10, None, None))
        if DAY2 in days:
            i = n + 1
            rows.append((pool, _fetch(DAY2), "success", f"{DAY2.isoformat()}T00:00:00.000Z",
                         1000.0 * i, i / 10, None, None))
    return rows


def token_rows(days=(DAY1, DAY2)):
    rows = []
    for day in days:
        for letter, (address, change, mcap) in TOKENS.items():
            market = ((None,), None, None, (mcap,), None, (2 * mcap,), change, change, change, change, change)
            rows.append(("ethereum", address, _fetch(day, 4), None, None, letter, f"Token {letter}", market))
        rows.append(("ethereum", ERROR_TOKEN, _fetch(day, 4), "coin not found", None, None, None, None))
    return rows


def platform_rows():
    return [(0, "ethereum", "Ethereum", 1, "eth"), (1, "", "Unlisted", None, None)]


def write_landing(spark, folder: str, days=(DAY1, DAY2)) -> str:
    tables = {
        "pool_feed": (feed_rows(days), schemas.POOL_FEED),
        "pool_points": (point_rows(days), schemas.POOL_POINTS),
        "token_market": (token_rows(days), schemas.TOKEN_MARKET),
        "asset_platforms": (platform_rows(), schemas.ASSET_PLATFORMS),
        "staged_pools": ([], STAGED_POOLS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
