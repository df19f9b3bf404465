"""Edge-case rows for the landing tables. All names, headlines and malformed documents are synthetic."""

import random
from datetime import date, timedelta

from tests.support import INF, NAN, utc_timestamp

LAST_DAY = date(2025, 6, 16)
FIRST_ID = 9_000_000_000_000

EDGE_CASE_SYMBOLS = [
    "",
    " pad ",
    'Q"U,O\\TE',
    "TWO\nLINES",
    "CR\r\nLF",
    "null",
    "#HASH",
    "ÅÉ",
    "📈",
    "Ａ",
    "A.NSB",
]
LONG_SYMBOL = "X" * 21


def _random_walk(rng: random.Random, length: int, price: float = 100.0) -> list[float]:
    return [price := round(price * rng.uniform(0.97, 1.03), 3) for _ in range(length)]


def _make_bars(symbol: str, closes: list, end_date: date = LAST_DAY) -> list[tuple]:
    days = [
        end_date - timedelta(days=offset) for offset in reversed(range(len(closes)))
    ]
    return [
        (symbol, day, close, close, close, close, 10)
        for day, close in zip(days, closes)
    ]


def stock_prices() -> list[tuple]:
    rng = random.Random(1)
    closes_by_symbol = {
        **{symbol: _random_walk(rng, 55) for symbol in EDGE_CASE_SYMBOLS},
        **{
            f"BARS{count}": _random_walk(rng, count)
            for count in (1, 2, 14, 15, 48, 49, 50, 59, 60)
        },
        "FLAT": [50.0] * 120,
        "RISING": [10.0 + step for step in range(70)],
        "GAPS": [
            None,
            NAN,
            *_random_walk(rng, 60),
            INF,
            -INF,
            *_random_walk(rng, 55),
            None,
        ],
        "ZEROS": [
            *_random_walk(rng, 55),
            0.0,
            0.0,
            5.0,
            -3.0,
            *_random_walk(rng, 10, 4.0),
            0.0,
            7.0,
        ],
        "HALVES": [1.005, 2.675],
        "TINYDROP": [2000.05, 2000.0],
        "NEGATIVE": [-8.0, -7.99],
        "NOTHING": [None] * 52,
    }
    rows = [
        bar
        for symbol, closes in closes_by_symbol.items()
        for bar in _make_bars(symbol, closes)
    ]
    rows += _make_bars("LEAP", _random_walk(rng, 370), date(2024, 2, 29))
    return [*rows, ("FLAT", date(2025, 1, 1), NAN, INF, None, 50.0, None)]


def watchlist() -> list[tuple]:
    companies = [
        "Smith & Sons",
        None,
        "",
        " two  spaces ",
        "a~b*c_d.e-f",
        "Café 東/+%",
        "'\"",
        "x",
        "y",
        "z",
        "w",
    ]
    entries = [
        *zip(EDGE_CASE_SYMBOLS, companies),
        (LONG_SYMBOL, "Long"),
        ("AB", "Ab"),
        ("FLAT", "F"),
        ("RISING", "R"),
    ]
    return [
        (symbol, FIRST_ID + index, company)
        for index, (symbol, company) in enumerate(entries)
    ]


def quote_frames() -> list[tuple]:
    def make_quote(ticker, close=10.0, volume=10.0):
        return {
            "ticker": ticker,
            "open": close,
            "high": close,
            "low": close,
            "close": close,
            "volume": volume,
        }

    volumes = [None, NAN, INF, -(2.0**63), 2.0**63, 2.0**63 - 1024, -1.9]
    frames = [
        (
            LAST_DAY,
            [
                make_quote(f"{symbol}.NS")
                for symbol in [*EDGE_CASE_SYMBOLS, LONG_SYMBOL, "AB"]
            ],
        ),
        (
            LAST_DAY,
            [
                None,
                make_quote(None),
                make_quote("flat.NS"),
                make_quote("FLAT.NS", 1.0),
                make_quote("FLAT.NS", 50.0, 10.7),
            ],
        ),
        (LAST_DAY - timedelta(days=17), [make_quote("RISING.NS", NAN)]),
        (date(2019, 1, 1), [make_quote("AB.NS", INF, volume) for volume in volumes]),
        (None, [make_quote("AB.NS")]),
        (LAST_DAY, None),
        (LAST_DAY, []),
    ]
    rows = [
        (FIRST_ID + index, utc_timestamp("2025-06-17"), *frame)
        for index, frame in enumerate(frames)
    ]
    return rows + rows[:2]


def minute_bars() -> list[tuple]:
    ticks = [
        *[(symbol, "2025-06-17 04:00", 101.0, 5) for symbol in EDGE_CASE_SYMBOLS],
        *[(f"BARS{count}", "2025-06-17 04:00", 101.0, 5) for count in (1, 48, 49, 59)],
        ("FLAT", "2025-06-17 03:44:59.999999", 50.0, None),
        ("FLAT", "2025-06-17 03:45", 50.0, None),
        ("FLAT", "2025-06-18 10:00", 60.0, None),
        ("FLAT", "2025-06-18 10:00:00.000001", 72.5, None),
        ("RISING", "2025-06-16 23:59", 200.0, 1),
        ("RISING", "2025-06-17 00:00", 90.0, 9),
        ("RISING", "2025-06-17 00:01", 0.0, 9),
        ("RISING", "2025-06-17 00:02", 85.0, 9),
        ("RISING", "2025-06-17 00:00", NAN, 2),
        ("GAPS", "2025-06-17 05:00", 99.0, 1),
        ("ZEROS", "2025-06-16 05:00", 6.0, 1),
        ("BARS60", "2025-06-17 05:00", 99.0, 1),
        ("BARS60", "2025-06-17 05:00", None, None),
        ("ONLYMINUTES", "1969-12-31 23:59", INF, 1),
    ]
    rows = [
        (
            FIRST_ID + index,
            symbol,
            utc_timestamp(ts),
            price,
            price,
            price,
            price,
            volume,
        )
        for index, (symbol, ts, price, volume) in enumerate(ticks)
    ]
    return rows + rows[-6:]


def quote_polls() -> list[tuple]:
    rng = random.Random(2)
    prices = [
        None,
        NAN,
        INF,
        0.0,
        -5.0,
        100.0,
        100.0,
        120.0,
        80.0,
        121.0,
        150.0,
        1000.0,
    ]
    start = utc_timestamp("2025-06-18 09:30")
    rows = [
        (
            FIRST_ID + index,
            rng.choice(["", "flat", "A.N.NSS", "åé"]),
            start
            + timedelta(
                seconds=30 * (index // 2 + rng.randint(-3, 1))
                + rng.choice([0, 0, 1e-6])
            ),
            rng.choice(prices),
            rng.choice([None, 9, 10]),
        )
        for index in range(200)
    ]
    return rows + rows[::7]


def macro_closes() -> list[tuple]:
    flat = [
        ("FLATSERIES", LAST_DAY - timedelta(days=offset), 3.0) for offset in range(20)
    ]
    weekend = [
        ("CL=F", date(2025, 6, 15), 0.0),
        ("^NSEI", date(2025, 3, 2), INF),
        ("^nsei", date(2025, 7, 1), 1.0),
    ]
    return flat + weekend


def rss_item(
    title="Made-up gain",
    link="https://x.example/a",
    when="16 Jun 2025 08:30:00 GMT",
    source="Wire",
) -> str:
    fields = {"title": title, "link": link, "pubDate": when, "source": source}
    return (
        "<item>"
        + "".join(
            f"<{tag}>{text}</{tag}>" for tag, text in fields.items() if text is not None
        )
        + "</item>"
    )


def rss_feed(*items: str) -> str:
    return f'<?xml version="1.0"?>\n<rss version="2.0"><channel><title>Search</title>{"".join(items)}</channel></rss>'


def news_feeds() -> list[tuple]:
    documents = [
        (
            "FLAT",
            rss_feed(
                rss_item(title=" "),
                rss_item(source="s" * 101),
                rss_item(when="31 Jun 2025 08:30:00 GMT"),
            ),
        ),
        (
            "RISING",
            rss_feed(
                rss_item("<![CDATA[ Surges & <rallies> ]]>"),
                rss_item(link="https://x.example/A"),
            ),
        ),
        (
            "",
            rss_feed(
                rss_item(),
                rss_item(link="https://x.example/0"),
                rss_item(link="\n b&amp;c\t", source="é" * 100),
            ),
        ),
        (
            "FLAT",
            rss_feed(
                rss_item("Sinks", "old", "Mon, 1 Jan 1990 00:10:00 +0530"),
                rss_item(link=None),
            ),
        ),
        ("BROKEN", rss_feed(rss_item(link="cut"))[:-4]),
        ("BROKEN", rss_feed()),
        ("BROKEN", None),
    ]
    rows = [
        (FIRST_ID + n, symbol, utc_timestamp("2025-06-17"), xml)
        for n, (symbol, xml) in enumerate(documents)
    ]
    return rows + rows[1:3]


def news_articles() -> list[tuple]:
    articles = [
        ("FLAT", "SURGES, surges;sinks", "2025-06-16 00:00", 0.9),
        ("FLAT", "surges " * 3000, "2025-06-16 23:59:59.999999", 0.0),
        ("FLAT", "sin\N{KELVIN SIGN}s ésinks", "2025-06-16 12:00", INF),
        ("", None, "2025-06-10 12:00", None),
        ("", "", "2025-06-11 00:00", NAN),
        (None, "sinks", "2025-06-16 12:00", -0.0),
        ("NOBARS", "rallies", "1969-12-31 23:59:59.5", -1.0),
        (LONG_SYMBOL, "falls", None, None),
    ]
    return [
        (
            FIRST_ID + n,
            symbol,
            title,
            ts and utc_timestamp(ts),
            "s" * (96 + n),
            f"https://x.example/{n % 7}",
            score,
        )
        for n, (symbol, title, ts, score) in enumerate(articles)
    ]


def headline_labels() -> list[tuple]:
    labels = [
        (0, "positive", 0.8),
        (0, "negative", NAN),
        (1, "Positive", 0.7),
        (2, None, 0.5),
        (3, "negative", 0.0),
    ]
    rows = [
        (FIRST_ID + n, f"https://x.example/{url}", *label_fields)
        for n, (url, *label_fields) in enumerate(labels)
    ]
    return [*rows, *rows, (FIRST_ID + 99, None, "positive", 1.0)]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    builders = [
        stock_prices,
        watchlist,
        quote_frames,
        minute_bars,
        quote_polls,
        macro_closes,
        news_feeds,
        news_articles,
        headline_labels,
    ]
    return {builder.__name__: builder() for builder in builders}
