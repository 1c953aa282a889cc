"""DuckDB SQL fragments shared by the plans' reference queries.

They implement the business rules independently of the Spark code. DuckDB uses floating-point division,
so means and scores are computed in integer hundredths.
"""

from collections.abc import Callable

# Field specs (type name or maximum string length) and the log table for each payload kind.
PAYLOAD_FIELDS = {
    "services": {
        "service_name": 100,
        "team": 100,
        "environment": 50,
        "criticality": 50,
    },
    "metrics": {
        "service_name": 100,
        "timestamp": "time",
        "cpu_usage": "percent",
        "memory_usage": "percent",
        "response_time_ms": "count",
        "request_count": "count",
        "error_rate": "percent",
    },
    "incidents": {
        "service_name": 100,
        "timestamp": "time",
        "severity": 50,
        "incident_type": 100,
        "duration_minutes": "count",
        "resolved": "flag",
    },
}
PAYLOAD_LOGS = {
    "services": "service_payloads",
    "metrics": "metric_payloads",
    "incidents": "incident_payloads",
}

METRIC_VALUES = "service_name, event_time, cpu_usage, memory_usage, response_time_ms, request_count, error_rate"
INCIDENT_VALUES = (
    "service_name, event_time, severity, incident_type, duration_minutes, resolved"
)


def mean(expr: str) -> str:
    """Return SQL for the mean of ``expr``, rounded once to two decimal places, half away from zero."""
    total = f"(sum({expr}) * 100)::HUGEINT"
    count = f"count({expr})"
    return f"((sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})))::BIGINT * 0.01)::DECIMAL(12, 2)"


MEANS = ", ".join(
    f"{mean(name)} AS avg_{name}"
    for name in ("cpu_usage", "memory_usage", "response_time_ms", "error_rate")
)

SUMMARY_VALUES = """
    service_name, avg_cpu_usage::DECIMAL(10, 2) AS avg_cpu_usage, avg_memory_usage::DECIMAL(10, 2) AS avg_memory_usage,
    avg_response_time_ms::DECIMAL(10, 2) AS avg_response_time_ms, avg_error_rate::DECIMAL(10, 2) AS avg_error_rate,
    total_requests, incident_count::INT AS incident_count, health_score::DECIMAL(10, 2) AS health_score
"""


def health(
    metrics: str = "service_metrics",
    incidents: str = "incidents",
    group_keys: str = "service_name",
) -> str:
    """Return a subquery that computes the health columns and ``metric_count``."""
    return f"""(
        SELECT m.* EXCLUDE (metric_count), coalesce(i.n, 0) AS incident_count,
               round(100 - 5 * avg_error_rate - 0.05 * avg_response_time_ms - 0.1 * avg_cpu_usage
                     - 0.5 * incident_count, 2)::DECIMAL(12, 2) AS health_score,
               metric_count
        FROM (SELECT {group_keys}, {MEANS}, sum(request_count)::BIGINT AS total_requests, count(*) AS metric_count
              FROM {metrics} GROUP BY {group_keys}) m
        LEFT JOIN (SELECT {group_keys}, count(*) AS n FROM {incidents} GROUP BY {group_keys}) i USING ({group_keys})
    )"""


def union_all_kinds(build_query: Callable[[str], str]) -> str:
    """Return the union of ``build_query(kind)`` across all payload kinds."""
    return " UNION ALL BY NAME ".join(
        f"({build_query(kind)})" for kind in PAYLOAD_FIELDS
    )


def is_object(text: str) -> str:
    """Return a predicate for a single strict JSON object. DuckDB's parser also accepts NaN and trailing commas."""
    outside_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""coalesce(json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf'), false)"""


def json_fields(text: str) -> str:
    """Return SQL that parses a JSON object into a map of field name to raw JSON value, or null for other input."""
    return f"""CASE WHEN {is_object(text)} THEN coalesce((
        SELECT map(list(key), list(value)) FROM (
            SELECT key, arg_max(value::VARCHAR, id) AS value
            FROM json_each(CASE WHEN json_valid({text}) THEN {text} END) WHERE key IS NOT NULL GROUP BY key
        )), MAP {{}}) END"""


def local_time(token: str) -> str:
    """Return SQL that parses a JSON value as the sender's local timestamp, or null if it is invalid."""
    text = f"({token} ->> '$')"
    time_pattern = r"[Tt ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
    epoch = f"try_cast({text} AS DECIMAL(30, 12))"
    micros_per_unit = f"if(abs({epoch}) > 20000000000, 1000, 1000000)::DECIMAL(7, 0)"
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d({time_pattern}([Zz]|[+-]([01]\d|2[0-3]):?[0-5]\d)?)?')
        THEN try_cast(upper(left(regexp_extract({text}, '^.{{10}}({time_pattern})?'), 26)) AS TIMESTAMP)
        WHEN regexp_matches({token}, '^[-\d]') OR regexp_full_match({text}, '[+-]?\d+(\.\d+)?')
        THEN try(make_timestamp(floor({epoch} * {micros_per_unit})::BIGINT))
    END"""


def offset_minutes(token: str) -> str:
    """Return SQL for the UTC offset of a valid JSON timestamp in minutes, or null if it has no offset."""
    offset = (
        rf"""replace(regexp_extract({token}, ':.*([+-]\d\d:?\d\d)"$', 1), ':', '')"""
    )
    return rf"""CASE WHEN {offset} <> '' THEN {offset}::INT // 100 * 60 + {offset}::INT % 100
        WHEN regexp_matches({token}, '[Zz]') OR NOT regexp_matches({token}, '^"\d{{4}}-') THEN 0 END"""


def utc_time(token: str) -> str:
    """Return SQL that parses a JSON value as a UTC timestamp, or null if it is invalid."""
    utc = f"{local_time(token)} - to_minutes(coalesce({offset_minutes(token)}, 0))"
    return f"list_filter([{utc}], lambda moment: year(moment) BETWEEN 1 AND 9999)[1]"


def _parse_field(name: str, spec: str | int) -> tuple[str, str, str]:
    """Return SQL for a field's parsed value, and for the constraint violation and table column derived from it."""
    token = f"fields['{name}']"
    value = f"{name}_value"
    text = f"({token} ->> '$')"
    is_number = rf"regexp_matches({token}, '^[-\d]')"

    def number(pattern: str) -> str:
        return rf"""CASE WHEN {token} = 'true' THEN '1' WHEN {token} = 'false' THEN '0' WHEN {is_number} THEN {token}
            ELSE nullif(regexp_extract({text}, '^\s*({pattern})\s*$', 1), '') END"""

    if spec == "time":
        return utc_time(token), "NULL", f"{value} AS event_time"
    if spec == "percent":
        rule = f"CASE WHEN {value}::DOUBLE NOT BETWEEN 0 AND 100 THEN 'range' END"
        return (
            number(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"),
            rule,
            f"try_cast({value} AS DECIMAL(5, 2)) AS {name}",
        )
    if spec == "count":
        numeric_text = number(r"[+-]?\d+(\.0+)?")
        rule = f"CASE WHEN {value} < 0 THEN 'range' WHEN {value} > 2147483647 THEN 'overflow' END"
        integer_expr = (
            f"list_filter([({numeric_text})::DOUBLE], lambda n: n = floor(n))[1]"
        )
        return integer_expr, rule, f"try_cast({value} AS INT) AS {name}"
    if spec == "flag":
        digit = f"CASE try_cast({token} AS DOUBLE) WHEN 1 THEN '1' WHEN 0 THEN '0' END"
        normalized = f"if({is_number}, {digit}, lower({text}))"
        boolean_expr = f"""CASE WHEN {normalized} IN ('1', 't', 'true', 'y', 'yes', 'on') THEN true
            WHEN {normalized} IN ('0', 'f', 'false', 'n', 'no', 'off') THEN false END"""
        return boolean_expr, "NULL", f"{value} AS {name}"
    rule = f"CASE WHEN length({value}) > {spec} THEN 'too_long' END"
    return (
        f"""CASE WHEN {token} LIKE '"%' THEN {text} END""",
        rule,
        f"{value} AS {name}",
    )


def validated(kind: str, source: str | None = None) -> str:
    """Return a subquery that validates a kind's payload log, or another ``source`` with a ``body`` column.

    It adds ``outcome``, ``model_errors``, ``table_errors``, the table columns and each ``<field>_value``.
    """
    field_exprs = {
        name: _parse_field(name, spec) for name, spec in PAYLOAD_FIELDS[kind].items()
    }
    values = ", ".join(
        f"{value} AS {name}_value" for name, (value, _, _) in field_exprs.items()
    )
    columns = ", ".join(column for _, _, column in field_exprs.values())
    errors = ", ".join(
        f"""'{name}:' || CASE WHEN coalesce(fields['{name}'], 'null') = 'null' THEN 'missing'
            WHEN {name}_value IS NULL THEN 'type' ELSE {rule} END"""
        for name, (_, rule, _) in field_exprs.items()
    )

    def concat_errors(codes: str) -> str:
        return f"coalesce(array_to_string(list_filter(broken, lambda e: regexp_matches(e, ':({codes})$')), ','), '')"

    return f"""(
        SELECT *, {concat_errors("missing|type|range")} AS model_errors, {concat_errors("too_long|overflow")} AS table_errors,
               CASE WHEN fields IS NULL THEN 'malformed' WHEN model_errors <> '' THEN 'invalid'
                    WHEN table_errors <> '' THEN 'unfit' ELSE 'accepted' END AS outcome
        FROM (
            WITH parsed AS MATERIALIZED (SELECT *, {json_fields("body")} AS fields FROM {source or PAYLOAD_LOGS[kind]}),
                 valued AS MATERIALIZED (SELECT *, {values} FROM parsed)
            SELECT *, {columns}, [{errors}] AS broken FROM valued
        )
    )"""


def accepted(kind: str, source: str | None = None) -> str:
    """Return a subquery that filters :func:`validated` to accepted rows."""
    return f"(SELECT * FROM {validated(kind, source)} WHERE outcome = 'accepted')"


def envelopes(kind: str) -> str:
    """Return a subquery of the raw zone envelopes for an event type, with the payload in ``body``."""
    return f"""(
        WITH outer_fields AS MATERIALIZED (SELECT object_key, {json_fields("body")} AS top FROM raw_objects)
        SELECT object_key, '{kind}' AS event_type, {utc_time("top['ingested_at']")} AS ingested_at,
               top['payload'] AS body
        FROM outer_fields WHERE top['event_type'] = '"{kind}"' AND body LIKE '{{%' AND ingested_at IS NOT NULL
    )"""


def object_key(kind: str, batch: str) -> str:
    """Return SQL for an envelope's object key, built from ``ingested_at`` and ``seq``. ``kind`` is a SQL expression."""
    digest = f"md5({kind} || '/{batch}/' || seq)"
    uuid = f"printf('%s-%s-3%s-8%s-%s', {digest}[:8], {digest}[9:12], {digest}[14:16], {digest}[18:20], {digest}[21:])"
    return f"{kind} || strftime(ingested_at, '/%Y/%m/%d/%Y%m%dT%H%M%SZ-') || {uuid} || '.json'"


# Validation results for all payload kinds.
ALL_VALIDATED = (
    "("
    + union_all_kinds(lambda kind: f"SELECT '{kind}' AS kind, * FROM {validated(kind)}")
    + ")"
)

# The event tables with the accepted payloads appended.
ALL_METRICS = f"(SELECT {METRIC_VALUES} FROM (FROM service_metrics UNION ALL BY NAME FROM {accepted('metrics')}))"
ALL_INCIDENTS = f"(SELECT {INCIDENT_VALUES} FROM (FROM incidents UNION ALL BY NAME FROM {accepted('incidents')}))"

# The catalog after upserting accepted registrations. New ids are max(id) + 1 plus the offset from the lowest seq.
UPDATED_CATALOG = f"""(
    SELECT coalesce(s.id, u.first_seq - (SELECT min(seq) FROM service_payloads)
                          + (SELECT coalesce(max(id), 0) + 1 FROM services)) AS id,
           service_name, coalesce(u.team, s.team) AS team, coalesce(u.environment, s.environment) AS environment,
           coalesce(u.criticality, s.criticality) AS criticality,
           CASE WHEN s.id IS NULL THEN u.created_at ELSE s.created_at END AS created_at
    FROM services s FULL JOIN (
        SELECT service_name, min(seq) AS first_seq, arg_min(ingested_at, seq) AS created_at, arg_max(team, seq) AS team,
               arg_max(environment, seq) AS environment, arg_max(criticality, seq) AS criticality
        FROM {accepted("services")} GROUP BY service_name
    ) u USING (service_name)
)"""
