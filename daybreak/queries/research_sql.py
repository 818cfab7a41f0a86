"""DuckDB SQL reference implementation of the only research query expressible in plain SQL."""

from daybreak.queries.model_sql import build_stage_ctes

COMOVING_SYMBOL_GROUPS = f"""
WITH RECURSIVE {build_stage_ctes()}, moves AS (
    SELECT symbol, date, ln(arg_max(close, timestamp) / max(open_price)) AS move
    FROM features
    GROUP BY 1, 2
    HAVING move IS NOT NULL
), links AS (
    SELECT a.symbol, b.symbol AS peer
    FROM moves AS a JOIN moves AS b ON a.date = b.date AND a.symbol <> b.symbol
    GROUP BY 1, 2
    HAVING count(*) >= 30 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move) AND corr(a.move, b.move) >= 0.6
), reach AS (
    SELECT symbol, symbol AS member FROM settings
    UNION
    SELECT reach.symbol, peer FROM reach JOIN links ON member = links.symbol
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS n_links
FROM reach
GROUP BY 1
"""
