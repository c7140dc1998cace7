"""DuckDB SQL stating what the deterministic jobs return, over views named after the tables.

Each statement is written independently of the Spark code (plain window
functions over whole series, no chunking), so comparing the two checks the
chunked windows, the parsers and the scoring expressions.  Jobs whose result
depends on a fit, a seed or a stream have no entry here.
"""

from __future__ import annotations

# NaN as NULL in a DuckDB double expression.
def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_DOUBLES = ["Price", "Open", "High", "Low", "Volume", "Change_Pct"]

# One symbol's series: non-null dates, NaN as NULL, ordered by date then the values.
_SERIES_ORDER = (
    "PARTITION BY Symbol ORDER BY Date, Price NULLS FIRST, Open NULLS FIRST, High NULLS FIRST, "
    "Low NULLS FIRST, Volume NULLS FIRST, Change_Pct NULLS FIRST"
)


def _series(source: str) -> str:
    cols = ", ".join(f"{_nn(c)} AS {c}" for c in _DOUBLES)
    return f"SELECT Symbol, Date, {cols} FROM {source} WHERE Date IS NOT NULL"


def _strict(c: str, n: int) -> str:
    frame = f"(w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({c}) OVER {frame} = {n} THEN avg({c}) OVER {frame} END"


def _partial(c: str, n: int) -> str:
    return f"avg({c}) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


_DIFF = "Price - lag(Price, 5) OVER w"
_RATIO = "CASE WHEN lag(Price, 5) OVER w <> 0 THEN Price / lag(Price, 5) OVER w * 100 END"
_LABEL = "CASE WHEN lead(Price) OVER w > Price THEN 1 ELSE 0 END"


def _features(source: str, means: str, momentum: str, extra: str = "") -> str:
    mean = _strict if means == "strict" else _partial
    return (
        f"SELECT *, {mean('Price', 5)} AS SMA_5, {mean('Price', 20)} AS SMA_20, "
        f"{momentum} AS Momentum_5, {mean('Volume', 20)} AS Volume_SMA_20{extra} "
        f"FROM ({_series(source)}) s WINDOW w AS ({_SERIES_ORDER})"
    )


_TRAIN_COLS = (
    "Symbol, Date, Price, Open, High, Low, Volume, Change_Pct, SMA_5, SMA_20, Momentum_5, Volume_SMA_20, Target"
)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in _TRAIN_COLS.split(", "))


def _training(momentum: str) -> str:
    return (
        f"SELECT {_TRAIN_COLS} FROM ({_features('quote_history', 'strict', momentum, ', ' + _LABEL + ' AS Target')}) f "
        f"WHERE {_COMPLETE}"
    )


TRAINING_FEATURES_SQL = _training(_DIFF)
FALLBACK_FEATURES_SQL = _training(_RATIO)

SERVING_FEATURES_SQL = (
    "SELECT Symbol, Date, Price, Volume, coalesce(SMA_5, Price) AS SMA_5, coalesce(SMA_20, Price) AS SMA_20, "
    "coalesce(Momentum_5, 100.0) AS Momentum_5, coalesce(Volume_SMA_20, Volume, 0.0) AS Volume_SMA_20 "
    f"FROM ({_features('live_quotes', 'partial', _RATIO)}) f"
)

SMA_STRICT_SQL = f"SELECT Symbol, Date, Price, SMA_5, SMA_20 FROM ({_features('quote_history', 'strict', _DIFF)}) f"
VOLUME_SMA_STRICT_SQL = (
    f"SELECT Symbol, Date, Price, Volume, Volume_SMA_20 FROM ({_features('quote_history', 'strict', _DIFF)}) f"
)
MOMENTUM_DIFF_SQL = f"SELECT Symbol, Date, Price, Momentum_5 FROM ({_features('quote_history', 'strict', _DIFF)}) f"
MOMENTUM_RATIO_SQL = f"SELECT Symbol, Date, Price, Momentum_5 FROM ({_features('quote_history', 'strict', _RATIO)}) f"
DIRECTION_LABELS_SQL = (
    f"SELECT Symbol, Date, Price, {_LABEL} AS Target FROM ({_series('quote_history')}) s "
    f"WINDOW w AS ({_SERIES_ORDER})"
)
SMA_PARTIAL_SQL = f"SELECT Symbol, Date, Price, SMA_5, SMA_20 FROM ({_features('live_quotes', 'partial', _RATIO)}) f"
VOLUME_SMA_PARTIAL_SQL = (
    f"SELECT Symbol, Date, Price, Volume, Volume_SMA_20 FROM ({_features('live_quotes', 'partial', _RATIO)}) f"
)

_CHRONO = (
    f"SELECT *, CASE WHEN row_number() OVER ({_SERIES_ORDER}) > count(*) OVER (PARTITION BY Symbol) "
    "- (count(*) OVER (PARTITION BY Symbol) + 4) // 5 THEN 'test' ELSE 'train' END AS role "
    "FROM ({rows}) t"
)
CHRONOLOGICAL_HOLDOUT_SQL = (
    "SELECT Symbol, Date, Price, Target, role FROM (" + _CHRONO.format(rows=TRAINING_FEATURES_SQL) + ") h"
)

# ---------------------------------------------------------------- parsers

_NUMBER = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def _number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {_NUMBER}) THEN TRY_CAST(trim({expr}, ' \t\n\r\x0b\x0c') AS DOUBLE) END"


def _mdy(t: str) -> str:
    parts = f"regexp_extract({t}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})$', ['m', 'd', 'y'])"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN "
        f"try_strptime(printf('%04d-%02d-%02d', {parts}.y::INT, {parts}.m::INT, {parts}.d::INT), '%Y-%m-%d')"
        " AT TIME ZONE 'UTC' END"
    )


def _price(t: str) -> str:
    return _number(f"replace({t}, ',', '')")


def _change(t: str) -> str:
    return _number(f"replace({t}, '%', '')")


def _vol_norm(t: str) -> str:
    return f"upper(regexp_replace({t}, '^\\s+|\\s+$', '', 'g'))"


def _vol_suffixed(t: str) -> str:
    u = _vol_norm(t)
    return (
        f"CASE WHEN {t} IS NULL THEN 0.0 WHEN contains({u}, 'M') THEN {_number(f'replace({u}, {chr(39)}M{chr(39)}, {chr(39)}{chr(39)})')} * 1000000.0 "
        f"WHEN contains({u}, 'K') THEN {_number(f'replace({u}, {chr(39)}K{chr(39)}, {chr(39)}{chr(39)})')} * 1000.0 ELSE 0.0 END"
    )


def _vol_plain(t: str) -> str:
    u = _vol_norm(t)
    return (
        f"CASE WHEN {t} IS NULL THEN 0.0 WHEN contains({u}, 'M') THEN {_number(f'replace({u}, {chr(39)}M{chr(39)}, {chr(39)}{chr(39)})')} * 1000000.0 "
        f"WHEN contains({u}, 'K') THEN {_number(f'replace({u}, {chr(39)}K{chr(39)}, {chr(39)}{chr(39)})')} * 1000.0 ELSE {_number(u)} END"
    )


PARSE_QUOTE_DATES_SQL = (
    f"SELECT date_text, {_mdy('date_text')} AS parsed, (date_text IS NULL OR {_mdy('date_text')} IS NOT NULL) AS ok "
    "FROM (SELECT DISTINCT Date AS date_text FROM raw_quotes) t"
)
PARSE_QUOTE_PRICES_SQL = (
    f"SELECT price_text, {_price('price_text')} AS value, (price_text IS NULL OR {_price('price_text')} IS NOT NULL) AS ok "
    "FROM (SELECT DISTINCT unnest([Price, Open, High, Low]) AS price_text FROM raw_quotes) t"
)
PARSE_VOLUME_SUFFIXED_SQL = (
    f"SELECT vol_text, {_vol_suffixed('vol_text')} AS volume, ({_vol_suffixed('vol_text')} IS NOT NULL) AS ok "
    "FROM (SELECT DISTINCT Vol AS vol_text FROM raw_quotes) t"
)
PARSE_CHANGE_PERCENT_SQL = (
    f"SELECT change_text, {_change('change_text')} AS change_pct, "
    f"(change_text IS NULL OR {_change('change_text')} IS NOT NULL) AS ok "
    "FROM (SELECT DISTINCT Change AS change_text FROM raw_quotes) t"
)
VOLUME_PARSER_DISAGREEMENT_SQL = (
    f"SELECT vol_text, {_vol_suffixed('vol_text')} AS suffixed, {_vol_plain('vol_text')} AS plain "
    "FROM (SELECT DISTINCT Vol AS vol_text FROM raw_quotes WHERE Vol IS NOT NULL) t "
    f"WHERE {_vol_suffixed('vol_text')} IS DISTINCT FROM {_vol_plain('vol_text')}"
)

_TYPED = (
    f"SELECT *, {_mdy('Date')} AS d, {_price('Price')} AS p, {_price('Open')} AS o, {_price('High')} AS h, "
    f"{_price('Low')} AS l, {_vol_suffixed('Vol')} AS v, {_change('Change')} AS c FROM raw_quotes"
)
CLEAN_QUOTES_SQL = (
    "SELECT Symbol, d AS Date, p AS Price, o AS Open, h AS High, l AS Low, v AS Volume, c AS Change_Pct "
    f"FROM ({_TYPED}) t"
)
_REASON = (
    "CASE WHEN Date IS NOT NULL AND d IS NULL THEN 'Date' WHEN Price IS NOT NULL AND p IS NULL THEN 'Price' "
    "WHEN Open IS NOT NULL AND o IS NULL THEN 'Open' WHEN High IS NOT NULL AND h IS NULL THEN 'High' "
    "WHEN Low IS NOT NULL AND l IS NULL THEN 'Low' WHEN v IS NULL THEN 'Vol' "
    "WHEN Change IS NOT NULL AND c IS NULL THEN 'Change' END"
)
QUARANTINE_RAW_QUOTES_SQL = (
    f"SELECT Symbol, Date, Price, Open, High, Low, Vol, Change, reason FROM "
    f"(SELECT *, {_REASON} AS reason FROM ({_TYPED}) t) q WHERE reason IS NOT NULL"
)


def _quality(col: str, typed: str) -> str:
    bad = f"{typed} IS NULL" if col == "Vol" else f"{col} IS NOT NULL AND {typed} IS NULL"
    nulls = f"count(*) FILTER (WHERE {col} IS NULL)"
    bads = f"count(*) FILTER (WHERE {bad})"
    return (
        f"SELECT '{col}' AS column_name, count(*) AS lines, {nulls} AS nulls, {bads} AS bad, "
        f"count(*) - {nulls} - {bads} AS parsed FROM ({_TYPED}) t"
    )


RAW_QUOTE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    _quality(c, t) for c, t in [("Date", "d"), ("Price", "p"), ("Open", "o"), ("High", "h"),
                                ("Low", "l"), ("Vol", "v"), ("Change", "c")]
)

SCAN_RAW_QUOTES_SQL = "SELECT Symbol, Date, Price, Open, High, Low, Vol, Change FROM raw_quotes"
SCAN_QUOTE_HISTORY_SQL = "SELECT Symbol, Date, " + ", ".join(f"{_nn(c)} AS {c}" for c in _DOUBLES) + " FROM quote_history"

_CUT = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"
SPLIT_BY_DATE_SQL = (
    f"SELECT Symbol, Date, {_nn('Price')} AS Price, CASE WHEN Date < {_CUT} THEN 'history' ELSE 'live' END AS side "
    "FROM (SELECT * FROM quote_history UNION ALL SELECT * FROM live_quotes) q WHERE Date IS NOT NULL"
)
SPLIT_COUNTS_SQL = (
    f"SELECT Symbol, count(*) FILTER (WHERE d < {_CUT}) AS history_rows, count(*) FILTER (WHERE d >= {_CUT}) AS live_rows "
    f"FROM (SELECT Symbol, {_mdy('Date')} AS d FROM raw_quotes) t GROUP BY Symbol"
)
SORT_QUOTES_BY_TIME_SQL = (
    "SELECT row_number() OVER (ORDER BY Date NULLS LAST, Symbol NULLS FIRST, Price NULLS FIRST, Open NULLS FIRST, "
    "High NULLS FIRST, Low NULLS FIRST, Volume NULLS FIRST, Change_Pct NULLS FIRST) AS position, Symbol, Date, Price "
    f"FROM ({SCAN_QUOTE_HISTORY_SQL}) q"
)
LATEST_QUOTE_PER_SYMBOL_SQL = (
    "SELECT Symbol, Date, Price, Open, High, Low, Volume, Change_Pct FROM ("
    "SELECT *, row_number() OVER (PARTITION BY Symbol ORDER BY Date DESC NULLS LAST, Price DESC NULLS LAST, "
    "Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST, "
    "Change_Pct DESC NULLS LAST) AS rn FROM (" + _series("live_quotes") + ") s) t WHERE rn = 1"
)
DROP_INCOMPLETE_ROWS_SQL = (
    "SELECT * FROM live_quotes WHERE Symbol IS NOT NULL AND Date IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _DOUBLES)
)

VALIDATE_MODELS_SQL = (
    "SELECT model_id, CASE WHEN len(weights) <> len(features) "
    "OR len(list_filter(weights, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 "
    "OR intercept IS NULL OR isnan(intercept) OR isinf(intercept) "
    "OR momentum_kind IS NULL OR momentum_kind NOT IN ('difference', 'ratio') THEN 'corrupt' "
    "WHEN len(list_filter(features, lambda f: f NOT IN ('SMA_5', 'SMA_20', 'Momentum_5', 'Volume_SMA_20'))) > 0 "
    "THEN 'unknown_feature' ELSE 'ok' END AS status, "
    "list_filter(features, lambda f: f NOT IN ('SMA_5', 'SMA_20', 'Momentum_5', 'Volume_SMA_20')) AS unknown "
    "FROM models"
)

FEED_REPLAYS_SQL = (
    "SELECT decode(value) AS payload, count(*) AS copies, min(timestamp) AS first_arrived, "
    "max(timestamp) AS last_arrived FROM (SELECT DISTINCT ON (topic, partition, \"offset\") * FROM quote_feed) r "
    "WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"
)

# ---------------------------------------------------------------- scoring with the active model

_TEST_BOTH = (
    "SELECT * FROM (" + _CHRONO.format(
        rows=f"SELECT {_TRAIN_COLS}, Momentum_5_ratio FROM ("
        + _features("quote_history", "strict", _DIFF, f", {_LABEL} AS Target, {_RATIO} AS Momentum_5_ratio")
        + f") f WHERE {_COMPLETE}"
    ) + ") h WHERE role = 'test'"
)


def _scored(rows: str, models: str = "(SELECT * FROM models WHERE active)") -> str:
    """Rows scored by the chosen models: momentum in each model's kind, unknown features as 0."""
    feature = (
        "CASE u.f WHEN 'SMA_5' THEN r.SMA_5 WHEN 'SMA_20' THEN r.SMA_20 "
        "WHEN 'Momentum_5' THEN (CASE WHEN m.momentum_kind = 'ratio' THEN r.Momentum_5_ratio ELSE r.Momentum_5 END) "
        "WHEN 'Volume_SMA_20' THEN r.Volume_SMA_20 ELSE 0.0 END"
    )
    return (
        "SELECT r.*, m.model_id, m.momentum_kind, m.intercept + (SELECT sum(u.w * " + feature + ") FROM "
        "(SELECT unnest(m.features) AS f, unnest(m.weights) AS w) u) AS margin "
        f"FROM ({rows}) r, {models} m "
        "WHERE m.momentum_kind <> 'ratio' OR r.Momentum_5_ratio IS NOT NULL"
    )


_PRED = "CASE WHEN margin > 0 THEN 1 ELSE 0 END"

HOLDOUT_ACCURACY_SQL = (
    f"SELECT count(*) AS test_rows, count(*) FILTER (WHERE {_PRED} = Target) AS correct, "
    f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {_PRED} = Target))::DOUBLE / count(*) END AS accuracy "
    f"FROM ({_scored(_TEST_BOTH)}) s"
)
ACCURACY_PER_SYMBOL_SQL = (
    f"SELECT Symbol, count(*) AS test_rows, count(*) FILTER (WHERE {_PRED} = Target) AS correct, "
    f"(count(*) FILTER (WHERE {_PRED} = Target))::DOUBLE / count(*) AS accuracy, avg(Target::DOUBLE) AS up_share "
    f"FROM ({_scored(_TEST_BOTH)}) s GROUP BY Symbol"
)
PREDICT_DIRECTION_SQL = (
    f"SELECT Symbol, Date, margin, {_PRED} AS prediction, 1 - 1 / (1 + exp(-margin)) AS probability_0, "
    "1 / (1 + exp(-margin)) AS probability_1 FROM ("
    + _scored(
        f"SELECT {_TRAIN_COLS}, Momentum_5_ratio FROM ("
        + _features("quote_history", "strict", _DIFF, f", {_LABEL} AS Target, {_RATIO} AS Momentum_5_ratio")
        + f") f WHERE {_COMPLETE}"
    )
    + ") s"
)


CONFUSION_MATRIX_SQL = (
    "SELECT model_id, count(*) FILTER (WHERE Target = 0 AND margin <= 0) AS tn, "
    "count(*) FILTER (WHERE Target = 0 AND margin > 0) AS fp, "
    "count(*) FILTER (WHERE Target = 1 AND margin <= 0) AS fn, "
    "count(*) FILTER (WHERE Target = 1 AND margin > 0) AS tp "
    f"FROM ({_scored(_TEST_BOTH, '(SELECT * FROM models WHERE len(weights) = len(features))')}) s GROUP BY model_id"
)


# Live serving features shaped for the active model: momentum in its kind, the serving fills.
_LIVE_FOR_MODEL = (
    "SELECT f.Symbol, f.Date, f.Price, f.Volume, coalesce(f.SMA_5, f.Price) AS SMA_5, "
    "coalesce(f.SMA_20, f.Price) AS SMA_20, "
    "CASE WHEN m.momentum_kind = 'ratio' THEN coalesce(f.Momentum_5, 100.0) ELSE coalesce(f.m_diff, 0.0) END "
    "AS Momentum_5, coalesce(f.Volume_SMA_20, f.Volume, 0.0) AS Volume_SMA_20, f.next_price, "
    "m.features AS m_features, m.weights AS m_weights, m.intercept AS m_intercept "
    "FROM (" + _features("live_quotes", "partial", _RATIO, f", {_DIFF} AS m_diff, lead(Price) OVER w AS next_price")
    + ") f, (SELECT * FROM models WHERE active) m"
)


def _feature_of(name: str) -> str:
    return (
        f"CASE {name} WHEN 'SMA_5' THEN l.SMA_5 WHEN 'SMA_20' THEN l.SMA_20 WHEN 'Momentum_5' THEN l.Momentum_5 "
        "WHEN 'Volume_SMA_20' THEN l.Volume_SMA_20 ELSE 0.0 END"
    )


_LIVE_SCORED = (
    "SELECT l.*, CASE WHEN l.Price IS NULL THEN NULL ELSE l.m_intercept + (SELECT sum(u.w * "
    + _feature_of("u.f")
    + ") FROM (SELECT unnest(l.m_features) AS f, unnest(l.m_weights) AS w) u) END AS margin, "
    "CASE WHEN l.next_price IS NULL OR l.Price IS NULL THEN NULL WHEN l.next_price > l.Price THEN 1 ELSE 0 END "
    f"AS outcome FROM ({_LIVE_FOR_MODEL}) l"
)
_LIVE_PRED = "CASE WHEN margin IS NULL THEN NULL WHEN margin > 0 THEN 1 ELSE 0 END"

ALIGN_MODEL_FEATURES_SQL = (
    "SELECT Symbol, Date, list_transform(m_features, lambda n: " + _feature_of("n").replace("l.", "")
    + "::DOUBLE) AS x FROM (" + _LIVE_FOR_MODEL + ") l"
)
SCORE_LIVE_QUOTES_SQL = (
    f"SELECT Symbol, strftime(Date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS Date, Price, {_LIVE_PRED} AS prediction, "
    "1 - 1 / (1 + exp(-margin)) AS probability_0, 1 / (1 + exp(-margin)) AS probability_1 "
    f"FROM ({_LIVE_SCORED}) s"
)
LIVE_PREDICTION_ACCURACY_SQL = (
    f"SELECT Symbol, count(*) AS scored_rows, count(*) FILTER (WHERE {_LIVE_PRED} = outcome) AS correct, "
    f"(count(*) FILTER (WHERE {_LIVE_PRED} = outcome))::DOUBLE / count(*) AS accuracy "
    f"FROM ({_LIVE_SCORED}) s WHERE margin IS NOT NULL AND outcome IS NOT NULL GROUP BY Symbol"
)
DAILY_DIRECTION_BREADTH_SQL = (
    f"SELECT Date, count(*) AS scored, avg({_LIVE_PRED}::DOUBLE) AS predicted_up, avg(outcome::DOUBLE) AS actual_up, "
    f"avg(CASE WHEN outcome IS NOT NULL THEN ({_LIVE_PRED} = outcome)::INT::DOUBLE END) AS hit_rate "
    f"FROM ({_LIVE_SCORED}) s WHERE margin IS NOT NULL GROUP BY Date"
)
ASSEMBLE_FEATURE_VECTORS_SQL = (
    "SELECT Symbol, Date, [SMA_5, SMA_20, Momentum_5, Volume_SMA_20] AS features, Target AS label "
    f"FROM ({TRAINING_FEATURES_SQL}) t"
)


CLASSIFICATION_REPORT_SQL = (
    "WITH s AS (SELECT Target, " + _PRED + " AS pred FROM (" + _scored(_TEST_BOTH) + ") x), "
    "c AS (SELECT count(*) FILTER (WHERE Target = 0 AND pred = 0) AS tn, "
    "count(*) FILTER (WHERE Target = 0 AND pred = 1) AS fp, count(*) FILTER (WHERE Target = 1 AND pred = 0) AS fn, "
    "count(*) FILTER (WHERE Target = 1 AND pred = 1) AS tp FROM s), "
    "k AS (SELECT '0' AS row, tn AS hit, fn AS wrong, fp AS missed FROM c "
    "UNION ALL SELECT '1', tp, fp, fn FROM c), "
    "m AS (SELECT row, CASE WHEN hit + wrong > 0 THEN hit / (hit + wrong) ELSE 0.0 END AS p, "
    "CASE WHEN hit + missed > 0 THEN hit / (hit + missed) ELSE 0.0 END AS r, hit + missed AS support "
    "FROM k WHERE hit + wrong + missed > 0), "
    "f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1 FROM m), "
    "t AS (SELECT tn + fp + fn + tp AS total, tn + tp AS correct FROM c) "
    "SELECT row, p AS precision, r AS recall, f1, support FROM f "
    "UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total > 0 THEN correct / total ELSE 0.0 END, total FROM t "
    "UNION ALL SELECT 'macro avg', coalesce(avg(p), 0.0), coalesce(avg(r), 0.0), coalesce(avg(f1), 0.0), "
    "(SELECT total FROM t) FROM f "
    "UNION ALL SELECT 'weighted avg', coalesce(sum(p * support) / (SELECT total FROM t), 0.0), "
    "coalesce(sum(r * support) / (SELECT total FROM t), 0.0), coalesce(sum(f1 * support) / (SELECT total FROM t), 0.0), "
    "(SELECT total FROM t) FROM f"
)

_BOTH_DEFINITIONS = (
    "SELECT Symbol, Price, Volume, "
    f"{_strict('Price', 5)} AS t5, {_strict('Price', 20)} AS t20, {_DIFF} AS tm, {_strict('Volume', 20)} AS tv, "
    f"coalesce({_partial('Price', 5)}, Price) AS s5, coalesce({_partial('Price', 20)}, Price) AS s20, "
    f"coalesce({_RATIO}, 100.0) AS sm, coalesce({_partial('Volume', 20)}, Volume, 0.0) AS sv "
    f"FROM ({_series('quote_history')}) s WINDOW w AS ({_SERIES_ORDER})"
)
TRAIN_SERVE_SKEW_REPORT_SQL = (
    "SELECT Symbol, feature, count(*) AS rows, "
    "count(*) FILTER (WHERE s IS NULL OR abs(s - t) > 1e-9 * greatest(1.0, abs(t))) AS differing, "
    "coalesce(max(abs(s - t)) FILTER (WHERE s IS NULL OR abs(s - t) > 1e-9 * greatest(1.0, abs(t))), 0.0) "
    "AS max_abs_diff FROM ("
    "SELECT Symbol, 'SMA_5' AS feature, t5 AS t, s5 AS s FROM b UNION ALL "
    "SELECT Symbol, 'SMA_20', t20, s20 FROM b UNION ALL "
    "SELECT Symbol, 'Momentum_5', tm, sm FROM b UNION ALL "
    "SELECT Symbol, 'Volume_SMA_20', tv, sv FROM b) u WHERE t IS NOT NULL GROUP BY Symbol, feature"
)
TRAIN_SERVE_SKEW_REPORT_SQL = f"WITH b AS ({_BOTH_DEFINITIONS}) " + TRAIN_SERVE_SKEW_REPORT_SQL


ORACLE_SQL: dict[str, str] = {
    "training_features": TRAINING_FEATURES_SQL,
    "fallback_features": FALLBACK_FEATURES_SQL,
    "serving_features": SERVING_FEATURES_SQL,
    "sma_strict": SMA_STRICT_SQL,
    "volume_sma_strict": VOLUME_SMA_STRICT_SQL,
    "momentum_diff": MOMENTUM_DIFF_SQL,
    "momentum_ratio": MOMENTUM_RATIO_SQL,
    "direction_labels": DIRECTION_LABELS_SQL,
    "sma_partial": SMA_PARTIAL_SQL,
    "volume_sma_partial": VOLUME_SMA_PARTIAL_SQL,
    "chronological_holdout": CHRONOLOGICAL_HOLDOUT_SQL,
    "parse_quote_dates": PARSE_QUOTE_DATES_SQL,
    "parse_quote_prices": PARSE_QUOTE_PRICES_SQL,
    "parse_volume_suffixed": PARSE_VOLUME_SUFFIXED_SQL,
    "parse_change_percent": PARSE_CHANGE_PERCENT_SQL,
    "volume_parser_disagreement": VOLUME_PARSER_DISAGREEMENT_SQL,
    "clean_quotes": CLEAN_QUOTES_SQL,
    "quarantine_raw_quotes": QUARANTINE_RAW_QUOTES_SQL,
    "raw_quote_quality_report": RAW_QUOTE_QUALITY_REPORT_SQL,
    "scan_raw_quotes": SCAN_RAW_QUOTES_SQL,
    "scan_quote_history": SCAN_QUOTE_HISTORY_SQL,
    "split_by_date": SPLIT_BY_DATE_SQL,
    "split_counts": SPLIT_COUNTS_SQL,
    "sort_quotes_by_time": SORT_QUOTES_BY_TIME_SQL,
    "latest_quote_per_symbol": LATEST_QUOTE_PER_SYMBOL_SQL,
    "drop_incomplete_rows": DROP_INCOMPLETE_ROWS_SQL,
    "validate_models": VALIDATE_MODELS_SQL,
    "feed_replays": FEED_REPLAYS_SQL,
    "holdout_accuracy": HOLDOUT_ACCURACY_SQL,
    "accuracy_per_symbol": ACCURACY_PER_SYMBOL_SQL,
    "predict_direction": PREDICT_DIRECTION_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "align_model_features": ALIGN_MODEL_FEATURES_SQL,
    "score_live_quotes": SCORE_LIVE_QUOTES_SQL,
    "live_prediction_accuracy": LIVE_PREDICTION_ACCURACY_SQL,
    "daily_direction_breadth": DAILY_DIRECTION_BREADTH_SQL,
    "assemble_feature_vectors": ASSEMBLE_FEATURE_VECTORS_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
}
