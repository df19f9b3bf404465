"""DuckDB SQL for the results of :mod:`marketflow.plans.news`.

DuckDB has no XML parser, so these queries use regular expressions and only support feeds with a simple structure.
"""


def _child_text_sql(tag: str) -> str:
    """Build SQL that extracts, decodes and trims the text of an RSS item's child element."""
    return rf"""
    nullif(trim(array_to_string(list_transform(
        regexp_extract_all(regexp_extract(item, '(?s)<{tag}(?: [^>]*)?>(.*?)</{tag}>', 1),
                           '(?s)<!\[CDATA\[.*?\]\]>|&[^;]+;|[^&<]+'),
        lambda part: CASE WHEN part LIKE '<%' THEN part[10:-4]
                          WHEN part LIKE '&#%' THEN chr(replace(part[3:-2], 'x', '0x')::INT)
                          WHEN part LIKE '&%'
                          THEN '<>&"'''[list_position(['lt', 'gt', 'amp', 'quot', 'apos'], part[2:-2])]
                          ELSE part END), ''), ' ' || chr(9) || chr(10) || chr(13)), '')
    """


FEED_URLS = """
SELECT symbol, position,
       'https://news.example/rss/search?q='
       || replace(replace(replace(url_encode(nullif(company, '')), '%20', '+'), '%2A', '*'), '~', '%7E')
       || '+when:7d&hl=en-IN&gl=IN&ceid=IN:en' AS url
FROM watchlist
"""

FEED_ENTRIES = rf"""
WITH documents AS (
    SELECT DISTINCT feed_id, symbol, regexp_extract_all(xml, '(?s)<item>.*?</item>') AS items
    FROM news_feeds WHERE regexp_matches(xml, '</rss>\s*$')),
texts AS (
    SELECT feed_id, entry_no::INT AS entry_no, symbol, {_child_text_sql("title")} AS title, {_child_text_sql("link")} AS url,
           regexp_extract({_child_text_sql("pubDate")},
                          '^(?:\w{{3}}, )?(\d\d? \w{{3}} \d{{4}} [\d:]{{8}} \S+)$', 1) AS stamp,
           {_child_text_sql("source")} AS source
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS entry_no FROM documents))
SELECT feed_id, entry_no, symbol, title, url,
       try_strptime(regexp_replace(stamp, 'GMT|UTC', '+0000'), '%d %b %Y %H:%M:%S %z') AS published_date, source,
       CASE WHEN title IS NULL THEN 'no_title' WHEN url IS NULL THEN 'no_link'
            WHEN published_date IS NULL THEN 'bad_date' WHEN source IS NULL THEN 'no_source'
            WHEN length(source) > 100 THEN 'long_source' ELSE 'ok' END AS status
FROM texts
"""

FIRST_ARRIVALS = f"""
SELECT url, feed_id, symbol, title, published_date, source, count(*) OVER story AS sightings,
       count(DISTINCT symbol) OVER story AS symbols, url IN (SELECT url FROM news_articles) AS already_stored
FROM ({FEED_ENTRIES}) WHERE status = 'ok'
WINDOW story AS (PARTITION BY url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY feed_id, entry_no) = 1
"""

LOADED_ARTICLES = f"""
SELECT *, false AS is_new FROM news_articles
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM news_articles) + row_number() OVER (ORDER BY feed_id, entry_no),
       symbol, title, published_date, source, url, 0.0, true
FROM (SELECT * FROM ({FEED_ENTRIES}) ANTI JOIN news_articles USING (url) WHERE status = 'ok'
      QUALIFY row_number() OVER (PARTITION BY url ORDER BY feed_id, entry_no) = 1)
"""

LOAD_REPORT = f"""
WITH entries AS (
    SELECT feed_id, status,
           url NOT IN (SELECT url FROM news_articles)
           AND row_number() OVER (PARTITION BY url, status ORDER BY feed_id, entry_no) = 1 AS is_new
    FROM ({FEED_ENTRIES}))
SELECT symbol, count(DISTINCT feed_id) AS feeds, count(*) FILTER (status IS NULL) AS empty_feeds,
       count(status) AS found, count(*) FILTER (status <> 'ok') AS skipped,
       count(*) FILTER (status = 'ok' AND is_new) AS added, count(*) FILTER (status = 'ok' AND NOT is_new) AS known
FROM (SELECT DISTINCT feed_id, symbol FROM news_feeds) LEFT JOIN entries USING (feed_id)
GROUP BY symbol
"""
