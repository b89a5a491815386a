"""Access audit against the ordered allow rules of the query engine.

Rules have a level (``catalog``, ``schema``, ``table``) and a rank within it.
Patterns are regular expressions over the whole value, case-sensitive, without
trimming; a NULL pattern matches anything and a pattern never matches a NULL
value.  Per request:

1. the first catalog rule matching user and catalog decides entry: none, or
   ``allow = 'none'``, denies at ``catalog``; ``read-only`` denies every
   privilege except SELECT at ``catalog``;
2. otherwise the first table rule matching user, catalog, schema and table
   decides at ``table``: allow when the privilege is in its list (exact text;
   NULL is never allowed); no matching table rule denies at ``table``.

Schema rules only decide ownership (:func:`schema_ownership`).

Two physical strategies give the same answer.  The rule table is a small,
fixed configuration table, so by default it is read once (after a size check)
and compiled into one ``CASE`` expression per level: regexes are compiled once
per task, evaluation stays in generated JVM code, and labelling a request needs
no join and no shuffle.  Past the size bound the rules are matched with a join
and the first match per request is picked by ``min_by``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.sizing import broadcast_if_small

# The five table privileges of the permission matrix.
PRIVILEGES = ("SELECT", "INSERT", "DELETE", "UPDATE", "OWNERSHIP")

# Rule tables up to this many rows are compiled into expressions; larger ones are
# matched by a join, which keeps generated code small.
MAX_COMPILED_RULES = 256

DIMENSIONS = {
    "user_pattern": "user_name",
    "catalog_pattern": "catalog_name",
    "schema_pattern": "schema_name",
    "table_pattern": "table_name",
}
LEVEL_DIMENSIONS = {
    "catalog": ("user_pattern", "catalog_pattern"),
    "schema": ("user_pattern", "catalog_pattern", "schema_pattern"),
    "table": ("user_pattern", "catalog_pattern", "schema_pattern", "table_pattern"),
}


def whole_match(value: Column, pattern: str) -> Column:
    """``value`` fully matches the regular expression ``pattern``; NULL values never match."""
    return F.coalesce(F.regexp_like(value, F.lit(f"^(?:{pattern})\\z")), F.lit(False))


def whole_match_col(value: Column, pattern: Column) -> Column:
    """Like :func:`whole_match` with the pattern in a column; a NULL pattern matches anything."""
    anchored = F.concat(F.lit("^(?:"), pattern, F.lit(")\\z"))
    return pattern.isNull() | F.coalesce(F.regexp_like(value, anchored), F.lit(False))


@dataclass(frozen=True)
class Rule:
    rule_id: int
    level: str
    rule_order: int
    patterns: dict
    privileges: tuple
    allow: str | None
    owner: bool | None


def load_rules(rules: DataFrame) -> list[Rule] | None:
    """The rules ordered by level rank, or None when the table is past the compile bound."""
    got = rules.orderBy("level", "rule_order", "rule_id").limit(MAX_COMPILED_RULES + 1).collect()
    if len(got) > MAX_COMPILED_RULES:
        return None
    out = []
    for r in got:
        out.append(Rule(
            int(r["rule_id"]), r["level"], int(r["rule_order"]),
            {k: r[k] for k in DIMENSIONS},
            tuple(r["privileges"] or ()), r["allow"], r["owner"],
        ))
    return out


def _matches(rule: Rule, dims) -> Column:
    cond = F.lit(True)
    for d in dims:
        p = rule.patterns[d]
        if p is not None:
            cond = cond & whole_match(F.col(DIMENSIONS[d]), p)
    return cond


def _first(rules: list[Rule], level: str, value) -> Column:
    """CASE over the level's rules in rank order yielding ``value(rule)`` for the first match."""
    chosen = [r for r in rules if r.level == level]
    expr = None
    for r in chosen:
        cond = _matches(r, LEVEL_DIMENSIONS[level])
        expr = F.when(cond, value(r)) if expr is None else expr.when(cond, value(r))
    return F.lit(None) if expr is None else expr


def _privilege_in(privs: tuple) -> Column:
    if not privs:
        return F.lit(False)
    return F.coalesce(F.col("privilege").isin(*privs), F.lit(False))


def _decide(cat_id: Column, cat_allow: Column, tab_id: Column, tab_ok: Column) -> list[Column]:
    entry_denied = cat_id.isNull() | ~F.coalesce(cat_allow.isin("all", "read-only"), F.lit(False))
    ro_denied = (cat_allow == "read-only") & ~F.coalesce(F.col("privilege") == "SELECT", F.lit(False))
    at_catalog = entry_denied | ro_denied
    decision = F.when(at_catalog, "deny").when(tab_id.isNull(), "deny").when(tab_ok, "allow").otherwise("deny")
    level = F.when(at_catalog, "catalog").otherwise("table")
    rule_id = F.when(at_catalog, cat_id).otherwise(tab_id).cast("bigint")
    return [decision.alias("decision"), level.alias("level"), rule_id.alias("rule_id")]


def _label_compiled(requests: DataFrame, rules: list[Rule]) -> DataFrame:
    cat_id = _first(rules, "catalog", lambda r: F.lit(r.rule_id))
    cat_allow = _first(rules, "catalog", lambda r: F.lit(r.allow))
    tab_id = _first(rules, "table", lambda r: F.lit(r.rule_id))
    tab_ok = _first(rules, "table", lambda r: _privilege_in(r.privileges))
    return requests.select("*", *_decide(cat_id, cat_allow, tab_id, tab_ok))


def _first_match_join(requests: DataFrame, rules: DataFrame, level: str, fields: list[str]) -> DataFrame:
    """First-ranked matching rule of ``level`` per distinct tuple of the level's dimensions.

    Decisions depend only on those dimensions, so each distinct tuple is matched
    once (join strategy); the result is keyed by the tuple itself.
    """
    cols = [DIMENSIONS[d] for d in LEVEL_DIMENSIONS[level]]
    keys = requests.select(*cols).distinct()
    lvl = rules.filter(F.col("level") == level)
    cond = F.lit(True)
    for d in LEVEL_DIMENSIONS[level]:
        cond = cond & whole_match_col(keys[DIMENSIONS[d]], lvl[d])
    pairs = keys.join(broadcast_if_small(lvl), cond, "inner")
    best = F.min_by(F.struct(*[F.col(f) for f in fields]), F.struct("rule_order", "rule_id"))
    grouped = pairs.groupBy(*[keys[c] for c in cols]).agg(best.alias("_r"))
    return grouped.select(*[F.col(c).alias(f"_{level}_{c}") for c in cols], "_r.*")


def _join_on_tuple(left: DataFrame, right: DataFrame, level: str) -> DataFrame:
    cols = [DIMENSIONS[d] for d in LEVEL_DIMENSIONS[level]]
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[f"_{level}_{c}"])
    return left.join(right, cond, "left")


def _label_joined(requests: DataFrame, rules: DataFrame) -> DataFrame:
    cat = _first_match_join(requests, rules, "catalog", ["rule_id", "allow"])
    cat = cat.withColumnRenamed("rule_id", "_cat_id").withColumnRenamed("allow", "_cat_allow")
    tab = _first_match_join(requests, rules, "table", ["rule_id", "privileges"])
    tab = tab.withColumnRenamed("rule_id", "_tab_id").withColumnRenamed("privileges", "_privs")
    out = _join_on_tuple(_join_on_tuple(requests, cat, "catalog"), tab, "table")
    tab_ok = F.coalesce(F.array_contains(F.col("_privs"), F.col("privilege")), F.lit(False))
    return out.select(
        *[requests[c] for c in requests.columns],
        *_decide(F.col("_cat_id"), F.col("_cat_allow"), F.col("_tab_id"), tab_ok),
    )


def label_requests(requests: DataFrame, rules: DataFrame, compiled: list[Rule] | None = None,
                   force_join: bool = False) -> DataFrame:
    """Add ``decision``, ``level`` and ``rule_id`` to every request row."""
    if not force_join:
        compiled = compiled if compiled is not None else load_rules(rules)
        if compiled is not None:
            return _label_compiled(requests, compiled)
    return _label_joined(requests, rules)


def audit_access(requests: DataFrame, rules: DataFrame, **kw) -> DataFrame:
    """One row per request: ``request_id, decision, level, rule_id``."""
    return label_requests(requests, rules, **kw).select("request_id", "decision", "level", "rule_id")


def effective_privileges(requests: DataFrame, rules: DataFrame, **kw) -> DataFrame:
    """Decision for every known user on every known table and each of the five privileges.

    The matrix is users x (tables x privileges) by definition; the smaller
    tables side is broadcast after a size check.
    """
    users = requests.select("user_name").distinct()
    known = requests.select("catalog_name", "schema_name", "table_name").dropna().distinct()
    privs = requests.sparkSession.createDataFrame([(p,) for p in PRIVILEGES], "privilege string")
    targets = known.crossJoin(F.broadcast(privs))
    matrix = users.crossJoin(broadcast_if_small(targets))
    labelled = label_requests(matrix, rules, **kw)
    return labelled.select(
        "user_name", "catalog_name", "schema_name", "table_name", "privilege", "decision", "level", "rule_id"
    )


def denied_requests_by_user(labelled: DataFrame) -> DataFrame:
    """Per (user, schema): requests, denied, and denied at the catalog."""
    return labelled.groupBy("user_name", "schema_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("decision") == "deny").alias("denied"),
        F.count_if((F.col("decision") == "deny") & (F.col("level") == "catalog")).alias("denied_at_catalog"),
    )


def rule_hit_counts(labelled: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: requests it decided, allowed and denied; plus one row for undecided requests.

    The labelled log is aggregated once by deciding rule; the rule table (small)
    is joined to those counts, and the NULL-rule group becomes the extra row.
    """
    hits = labelled.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("decided"),
        F.count_if(F.col("decision") == "allow").alias("allowed"),
        F.count_if(F.col("decision") == "deny").alias("denied"),
    )
    per_rule = rules.select("rule_id", "level").join(hits.filter(F.col("rule_id").isNotNull()), "rule_id", "left")
    per_rule = per_rule.na.fill(0, ["decided", "allowed", "denied"])
    zero = labelled.sparkSession.createDataFrame([(None, 0, 0, 0)], "rule_id bigint, decided long, allowed long, denied long")
    undecided = (
        hits.filter(F.col("rule_id").isNull()).unionByName(zero)
        .agg(*[F.sum(c).alias(c) for c in ("decided", "allowed", "denied")])
        .select(F.lit(None).cast("bigint").alias("rule_id"), F.lit(None).cast("string").alias("level"), "*")
    )
    return per_rule.unionByName(undecided).select(
        "rule_id", "level",
        F.col("decided").cast("bigint"), F.col("allowed").cast("bigint"), F.col("denied").cast("bigint"),
    )


def schema_ownership(requests: DataFrame, rules: DataFrame, compiled: list[Rule] | None = None,
                     force_join: bool = False) -> DataFrame:
    """Per (user, catalog, schema) seen in the log: ownership under the ordered schema rules."""
    triples = requests.select("user_name", "catalog_name", "schema_name").dropna().distinct()
    if not force_join:
        compiled = compiled if compiled is not None else load_rules(rules)
    if compiled is not None and not force_join:
        cat_id = _first(compiled, "catalog", lambda r: F.lit(r.rule_id))
        cat_allow = _first(compiled, "catalog", lambda r: F.lit(r.allow))
        sch_id = _first(compiled, "schema", lambda r: F.lit(r.rule_id))
        sch_owner = _first(compiled, "schema", lambda r: F.lit(r.owner))
        entered = cat_id.isNotNull() & F.coalesce(cat_allow == "all", F.lit(False))
        return triples.select(
            "user_name", "catalog_name", "schema_name",
            F.when(entered & sch_id.isNotNull(), sch_owner).otherwise(F.lit(False)).cast("boolean").alias("is_owner"),
            F.when(entered, sch_id).cast("bigint").alias("rule_id"),
        )
    cat = _first_match_join(triples, rules, "catalog", ["rule_id", "allow"])
    cat = cat.withColumnRenamed("rule_id", "_cat_id").withColumnRenamed("allow", "_cat_allow")
    sch = _first_match_join(triples, rules, "schema", ["rule_id", "owner"])
    sch = sch.withColumnRenamed("rule_id", "_sch_id").withColumnRenamed("owner", "_owner")
    out = _join_on_tuple(_join_on_tuple(triples, cat, "catalog"), sch, "schema")
    entered = F.col("_cat_id").isNotNull() & F.coalesce(F.col("_cat_allow") == "all", F.lit(False))
    return out.select(
        triples["user_name"], triples["catalog_name"], triples["schema_name"],
        F.when(entered & F.col("_sch_id").isNotNull(), F.col("_owner")).otherwise(F.lit(False)).cast("boolean")
        .alias("is_owner"),
        F.when(entered, F.col("_sch_id")).cast("bigint").alias("rule_id"),
    )


def late_requests(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Requests that reached the log an hour or more after they were made, per user and day of the request.

    ``late_by_a_day`` counts those that took 24 hours or more.  A request without
    an arrival is not late.  Both logs are joined by request id; only counts are
    grouped by user, so a busy account is summed up before it is shuffled.
    """
    delay = F.unix_micros("arrived_at") - F.unix_micros("requested_at")
    hour = 3_600_000_000
    late = requests.select("request_id", "user_name", "requested_at").join(
        arrivals.select("request_id", "arrived_at"), "request_id").where(delay >= hour)
    return late.groupBy("user_name", F.to_date("requested_at").alias("request_date")).agg(
        F.count(F.lit(1)).alias("late_requests"), F.count_if(delay >= 24 * hour).alias("late_by_a_day"),
        F.max("arrived_at").alias("last_arrived_at"))
