"""Validated bulk changes: each batch gives the result of applying its
requests one at a time in ``seq`` order, plus the new table versions and
one audit event per applied request.

Order-dependent parts are expressed with aggregates and joins rather than
a serial scan: the first delete of a risk is a ``min(seq)``, the status a
change replaces is ``lag_in_groups`` over applied changes (safe when one
risk receives most changes), and new ids come from ``number_rows``.

Mapping additions and removals interact through the mapping ids that
additions create, so ``apply_mapping_requests`` iterates to a fixpoint: it
starts from the ids that additions get if every removal succeeds, resolves
removals against them, follows each pair's links from an addition to the
removal that ends it and on to the next addition, numbers the applied
additions, and stops once the numbering no longer changes.  Each pass
extends the prefix of requests (in seq order) whose outcome is final, so
the loop ends; in practice it takes one or two passes, however often a pair
is mapped and unmapped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.details import audit_details
from riskspark.functions.scoring import risk_code, risk_level, risk_score
from riskspark.functions.text import strip
from riskspark.operators.sequence import follow_links, lag_in_groups, last_in_groups, next_id_after, number_rows
from riskspark.session import ensure_checkpoint_dir

STATUSES = ("Identified", "Assessed", "Treatment Planned", "Mitigating", "Accepted", "Closed")
DEFAULT_TREATMENT = "Mitigate"
DEFAULT_MAPPING_TYPE = "Mitigating"
_INT = r"^[+-]?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

TEXT_FIELDS = ("risk_title", "risk_description", "category_id", "risk_owner_id", "probability", "impact",
               "mitigation_plan", "business_impact", "treatment_type", "review_date")

EVENT_COLUMNS = ["log_id", "user_id", "action", "entity_type", "entity_id", "details", "ip_address", "created_at"]


@dataclass
class ChangeSet:
    """Outcome of one batch: per-request results, changed tables, new audit events, rejects."""

    results: DataFrame
    tables: dict
    events: DataFrame
    rejects: DataFrame
    pending_events: DataFrame | None = None   # the same events before numbering, with their request seq


def _whole_number(c: Column, dtype: str) -> Column:
    """Optional sign and ASCII digits, parsed; anything else (or overflow) is NULL."""
    return F.when(c.rlike(_INT), c.try_cast(dtype))


def _score_value(c: Column) -> Column:
    v = _whole_number(c, "int")
    return F.when(v.between(1, 5), v)


def cleaned_submissions(submissions: DataFrame) -> DataFrame:
    """Submissions with every text field stripped (NULL kept aside as ``_raw_treatment``)."""
    cols = [F.col(c) for c in submissions.columns if c not in TEXT_FIELDS]
    cleaned = [F.coalesce(strip(c), F.lit("")).alias(c) for c in TEXT_FIELDS]
    return submissions.select(*cols, *cleaned, F.col("treatment_type").isNull().alias("_no_treatment"))


def validate_risks(submissions: DataFrame) -> DataFrame:
    """First failing check of each submission ('title', 'required', 'score', 'review_date') and cleaned values."""
    s = cleaned_submissions(submissions)
    prob, imp = _score_value(F.col("probability")), _score_value(F.col("impact"))
    date_ok = F.col("review_date").rlike(_DATE) & F.try_to_date(F.col("review_date"), "yyyy-MM-dd").isNotNull()
    reason = (F.when(F.length("risk_title") < 5, F.lit("title"))
              .when((F.col("category_id") == "") | (F.col("risk_owner_id") == ""), F.lit("required"))
              .when(prob.isNull() | imp.isNull(), F.lit("score"))
              .when((F.col("review_date") != "") & ~date_ok, F.lit("review_date")))
    return s.select(
        "seq", "user_id", "ip_address", "requested_at", "risk_title", "risk_description", "category_id",
        "risk_owner_id", "mitigation_plan", "business_impact",
        prob.alias("probability_value"), imp.alias("impact_value"),
        F.when(F.col("_no_treatment"), F.lit(DEFAULT_TREATMENT)).otherwise(F.col("treatment_type")).alias("treatment"),
        F.when(date_ok, F.to_date("review_date", "yyyy-MM-dd")).alias("review_date_value"),
        reason.alias("reject_reason"))


def validate_risks_report(submissions: DataFrame) -> DataFrame:
    v = validate_risks(submissions)
    return v.select("seq", "risk_title", F.col("probability_value").alias("probability"),
                    F.col("impact_value").alias("impact"), F.col("treatment").alias("treatment_type"),
                    F.col("review_date_value").alias("review_date"), "reject_reason")


def checked_submissions(submissions: DataFrame, categories: DataFrame, users: DataFrame) -> DataFrame:
    """Validation plus the key checks 'unknown_category' and 'unknown_owner'."""
    v = validate_risks(submissions)
    v = v.withColumn("_cat", _whole_number(F.col("category_id"), "long")) \
         .withColumn("_owner", _whole_number(F.col("risk_owner_id"), "long"))
    cats = categories.select(F.col("category_id").alias("_cat"), F.lit(True).alias("_cat_ok")).distinct()
    owners = users.select(F.col("user_id").alias("_owner"), F.lit(True).alias("_owner_ok")).distinct()
    j = v.join(cats, "_cat", "left").join(owners, "_owner", "left")
    reason = (F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
              .when(F.col("_cat_ok").isNull(), F.lit("unknown_category"))
              .when(F.col("_owner_ok").isNull(), F.lit("unknown_owner")))
    return j.withColumn("reject_reason", reason)


def assign_risk_ids(accepted: DataFrame, risks: DataFrame, code_prefix: str = "RISK-2025-") -> DataFrame:
    """Dense ids after the highest existing risk id, in seq order, and the derived codes."""
    numbered = number_rows(accepted, [F.col("seq").asc()], out="risk_id", start=next_id_after(risks, "risk_id"))
    return numbered.withColumn("risk_code", risk_code("risk_id", code_prefix))


def number_events(events: DataFrame, logs: DataFrame) -> DataFrame:
    """Give new audit events log ids after the highest existing one, in (seq, _order) order."""
    order = [F.col("seq").asc()] + ([F.col("_order").asc()] if "_order" in events.columns else [])
    numbered = number_rows(events, order, out="log_id", start=next_id_after(logs, "log_id"))
    return numbered.select(*EVENT_COLUMNS)


def create_risks(submissions: DataFrame, risks: DataFrame, categories: DataFrame, users: DataFrame,
                 logs: DataFrame) -> ChangeSet:
    """Insert valid submissions as new Identified risks, log each creation, set rejects aside."""
    checked = checked_submissions(submissions, categories, users)
    accepted = checked.where(F.col("reject_reason").isNull())
    ids = assign_risk_ids(accepted.select("seq"), risks)
    full = checked.join(ids, "seq", "left")
    score = risk_score("probability_value", "impact_value")
    applied = F.col("risk_id").isNotNull()
    results = full.select(
        "seq", "risk_id", "risk_code",
        F.when(applied, score).alias("risk_score"),
        F.when(applied, risk_level(score)).alias("risk_level"),
        F.when(applied, F.lit("Identified")).alias("status"),
        "reject_reason")
    inserted = full.where(applied)
    new_rows = inserted.select(
        "risk_id", "risk_code", "risk_title", "risk_description",
        F.col("_cat").alias("category_id"), F.col("_owner").alias("risk_owner_id"),
        F.col("probability_value").alias("probability"), F.col("impact_value").alias("impact"),
        F.lit("Identified").alias("status"),
        F.col("treatment").alias("treatment_type"), "mitigation_plan", "business_impact",
        F.col("review_date_value").alias("review_date"), F.col("user_id").alias("created_by"),
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"))
    new_risks = risks.unionByName(new_rows)
    s = risk_score("probability_value", "impact_value")
    events = inserted.select(
        "seq", "user_id", F.lit("RISK_CREATED").alias("action"), F.lit("risks").alias("entity_type"),
        F.col("risk_id").alias("entity_id"),
        audit_details("RISK_CREATED", risk_code=F.col("risk_code"), risk_title=F.col("risk_title"),
                      risk_level=risk_level(s), probability=F.col("probability_value"),
                      impact=F.col("impact_value"), score=s,
                      created_by=F.col("user_id").cast("string")).alias("details"),
        "ip_address", F.col("requested_at").alias("created_at"))
    rejects = submissions.join(full.where(~applied).select("seq", "reject_reason"), "seq")
    return ChangeSet(results, {"risks": new_risks}, number_events(events, logs), rejects, events)


# ---- risk status changes and deletions -----------------------------------

def _risk_changes(changes: DataFrame, risks: DataFrame) -> DataFrame:
    """Every change request with the stored risk it names (NULL when unknown) and its first delete.

    When ``risks`` carries ``_since`` (the replay position a risk was created at) and the
    requests carry ``_pos`` (their replay position), a risk exists only for later requests.
    """
    since = F.col("_since") if "_since" in risks.columns else F.lit(None).cast("long")
    stored = risks.select("risk_id", F.col("status").alias("_stored_status"), "risk_code", "risk_title",
                          since.alias("_since"), F.lit(True).alias("_present"))
    req = changes.join(stored, "risk_id", "left")
    if "_pos" in changes.columns:
        visible = F.col("_since").isNull() | (F.col("_since") < F.col("_pos"))
    else:
        visible = F.lit(True)
    req = req.withColumn("_exists", F.col("_present") & visible)
    first_delete = (req.where((F.col("op") == "delete") & F.col("_exists"))
                    .groupBy("risk_id").agg(F.min("seq").alias("_first_delete")))
    return req.join(first_delete, "risk_id", "left")


def _status_chain(applied: DataFrame, bucket_width: int) -> DataFrame:
    """previous_status for applied status changes: the prior applied change's status, else the stored one."""
    chained = lag_in_groups(applied, ["risk_id"], "seq", "status", "_prev", bucket_width=bucket_width)
    return chained.withColumn("previous_status",
                              F.when(F.col("_prev").isNull(), F.col("_stored_status")).otherwise(F.col("_prev")))


def apply_risk_changes(changes: DataFrame, risks: DataFrame, mappings: DataFrame, logs: DataFrame,
                       ops=("status", "delete"), bucket_width: int = 1 << 16) -> ChangeSet:
    """Status changes and deletions applied in seq order, each seeing the state the earlier ones left.

    ``ops`` restricts the batch to some request kinds (others are ignored).
    """
    req = _risk_changes(changes.where(F.col("op").isin(*ops)) if len(ops) < 2 else changes, risks)
    exists_now = F.coalesce(F.col("_exists"), F.lit(False)) & (
        F.col("_first_delete").isNull() | (F.col("seq") <= F.col("_first_delete")))
    is_status, is_delete = F.col("op") == "status", F.col("op") == "delete"
    valid_status = F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))
    reason = (F.when(~F.coalesce(is_status | is_delete, F.lit(False)), F.lit("invalid_op"))
              .when(is_status & ~valid_status, F.lit("invalid_status"))
              .when(is_status & ~(exists_now & (F.col("seq") != F.coalesce("_first_delete", F.lit(-1)))),
                    F.lit("unknown_risk"))
              .when(is_delete & ~(F.coalesce(F.col("_exists"), F.lit(False)) & (F.col("seq") == F.col("_first_delete"))),
                    F.lit("unknown_risk")))
    req = req.withColumn("reject_reason", reason).withColumn("applied", F.col("reject_reason").isNull())
    status_applied = req.where(F.col("applied") & is_status)
    chained = _status_chain(status_applied, bucket_width).select("seq", "previous_status")
    # every output below derives from this per-request frame: compute it once
    ensure_checkpoint_dir(req.sparkSession)
    out = req.join(chained, "seq", "left").checkpoint()
    status_applied = out.where(F.col("applied") & is_status)
    results = out.select(
        "seq", "op", "risk_id",
        F.when(F.col("applied") & is_status, F.col("previous_status")).alias("previous_status"),
        F.when(F.col("applied") & is_status, F.col("status")).alias("new_status"),
        "applied", "reject_reason", "_stored_status", "risk_code", "risk_title", "user_id", "ip_address",
        "requested_at")

    # new table versions
    final = (status_applied.groupBy("risk_id")
             .agg(F.max_by("status", "seq").alias("_final"), F.max_by("requested_at", "seq").alias("_changed_at")))
    deleted = out.where(F.col("applied") & is_delete).select("risk_id")
    new_risks = (risks.join(deleted, "risk_id", "left_anti").join(final, "risk_id", "left")
                 .withColumn("status", F.coalesce("_final", "status"))
                 .withColumn("updated_at", F.coalesce("_changed_at", "updated_at"))
                 .select(*[c for c in risks.columns if not c.startswith("_")]))
    new_mappings = mappings.join(deleted, "risk_id", "left_anti")

    applied = results.where(F.col("applied"))
    by = F.col("user_id").cast("string")
    status_events = applied.where(F.col("op") == "status").select(
        "seq", "user_id", F.lit("RISK_STATUS_UPDATED").alias("action"), F.lit("risks").alias("entity_type"),
        F.col("risk_id").alias("entity_id"),
        audit_details("RISK_STATUS_UPDATED", risk_code=F.col("risk_code"), risk_title=F.col("risk_title"),
                      previous_status=F.col("previous_status"), new_status=F.col("new_status"),
                      updated_by=by).alias("details"),
        "ip_address", F.col("requested_at").alias("created_at"))
    delete_events = applied.where(F.col("op") == "delete").select(
        "seq", "user_id", F.lit("RISK_DELETED").alias("action"), F.lit("risks").alias("entity_type"),
        F.col("risk_id").alias("entity_id"),
        audit_details("RISK_DELETED", risk_code=F.col("risk_code"), risk_title=F.col("risk_title"),
                      deleted_by=by).alias("details"),
        "ip_address", F.col("requested_at").alias("created_at"))
    pending = status_events.unionByName(delete_events)
    rejects = changes.join(out.where(~F.col("applied")).select("seq", "reject_reason"), "seq")
    return ChangeSet(results, {"risks": new_risks, "risk_compliance_mapping": new_mappings},
                     number_events(pending, logs), rejects, pending)




def delete_risks_report(change_set: ChangeSet, mappings: DataFrame) -> DataFrame:
    counts = mappings.groupBy("risk_id").agg(F.count(F.lit(1)).alias("_n"))
    r = change_set.results.join(counts, "risk_id", "left")
    return r.select("seq", "risk_id",
                    F.when(F.col("applied"), F.col("risk_code")).alias("risk_code"),
                    F.when(F.col("applied"), F.col("risk_title")).alias("risk_title"),
                    F.when(F.col("applied"), F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("long")
                    .alias("removed_mappings"),
                    "applied", "reject_reason")




# ---- mapping additions and removals ----------------------------------------

def _mapping_requests(requests: DataFrame, risks: DataFrame, categories: DataFrame,
                      controls: DataFrame) -> DataFrame:
    """Requests with their static checks (risk with a known category, required inputs, op)."""
    since = F.col("_since") if "_since" in risks.columns else F.lit(None).cast("long")
    until = F.col("_until") if "_until" in risks.columns else F.lit(None).cast("long")
    ok_risks = (risks.select("risk_id", "category_id", "risk_code", since.alias("_since"), until.alias("_until"))
                .join(categories.select("category_id").distinct(), "category_id")
                .select("risk_id", "risk_code", "_since", "_until", F.lit(True).alias("_risk_ok")))
    known = controls.select("control_id", "control_code", F.lit(True).alias("_control_ok"))
    r = requests.join(ok_risks, "risk_id", "left").join(known, "control_id", "left")
    is_add, is_remove = F.col("op") == "add", F.col("op") == "remove"
    risk_ok = F.coalesce(F.col("_risk_ok"), F.lit(False))
    if "_pos" in requests.columns:
        # in a replay a risk exists from its creation until its deletion
        risk_ok = risk_ok & (F.col("_since").isNull() | (F.col("_since") < F.col("_pos"))) \
            & (F.col("_until").isNull() | (F.col("_until") > F.col("_pos")))
    static = (F.when(~F.coalesce(is_add | is_remove, F.lit(False)), F.lit("invalid_op"))
              .when(~risk_ok, F.lit("unknown_risk"))
              .when(is_add & F.col("control_id").isNull(), F.lit("control_required"))
              .when(is_remove & F.col("mapping_id").isNull(), F.lit("mapping_required")))
    return r.withColumn("_static", static).withColumn(
        "_control_ok", F.coalesce(F.col("_control_ok"), F.lit(False)))


def _epochs(adds: DataFrame, removes: DataFrame, originals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which adds open a mapping and which removes close one, per (risk, control) pair.

    ``adds``: seq, risk_id, control_id (eligible additions, control known).
    ``removes``: seq, risk_id, control_id, _target (seq of the add it names, -1 for the original mapping).
    ``originals``: risk_id, control_id of mappings present before the batch.
    Returns (starts: pair + _start, ends: pair + _start + _end); _start is -1 for an original.
    """
    pair = ["risk_id", "control_id"]
    ends = (removes.where(F.col("seq") > F.col("_target"))
            .groupBy(*pair, F.col("_target").alias("_start")).agg(F.min("seq").alias("_end")))
    # the first addition after an end opens the next mapping of the pair: in descending order it is the last one before
    timeline = adds.select(*pair, "seq", F.col("seq").alias("_add"), F.lit(None).cast("long").alias("_start")).unionByName(
        ends.select(*pair, F.col("_end").alias("seq"), F.lit(None).cast("long").alias("_add"), "_start"))
    linked = last_in_groups(timeline.withColumn("_back", -F.col("seq")), pair, "_back", "_add", "next")
    links = linked.where(F.col("_start").isNotNull()).select(*pair, F.col("_start").alias("node"), "next").checkpoint()
    first_adds = (adds.join(originals.select(*pair), pair, "left_anti")
                  .groupBy(*pair).agg(F.min("seq").alias("node")).select("node"))
    known = F.col("next").isNotNull()
    reopened = links.where((F.col("node") == -1) & known).select(F.col("next").alias("node"))
    opened = follow_links(links.where((F.col("node") >= 0) & known), first_adds.union(reopened))
    starts = (adds.join(opened.withColumnRenamed("node", "seq"), "seq").select(*pair, F.col("seq").alias("_start"))
              .unionByName(originals.select(*pair, F.lit(-1).cast("long").alias("_start")))).checkpoint()
    return starts, ends.join(starts, [*pair, "_start"]).select(*pair, "_start", "_end").checkpoint()


def _expected_ids(adds: DataFrame, originals: DataFrame, pair_ends: DataFrame, naming_new: DataFrame,
                  start_id: DataFrame) -> DataFrame:
    """A first guess of the ids that additions get: as if every removal of a new mapping found it open.

    Such a removal is taken to mean the pair that its risk was last mapped in. An addition then
    opens a mapping if the request before it on the same pair removes one.
    """
    pair = ["risk_id", "control_id"]
    asked = adds.select("seq", *pair).unionByName(naming_new.select("seq", "risk_id", F.lit(None).cast("long").alias("control_id")))
    meant = (last_in_groups(asked, ["risk_id"], "seq", "control_id", "_control").where("control_id is null")
             .select("seq", "risk_id", F.col("_control").alias("control_id")).where("control_id is not null"))
    timeline = (adds.select("seq", *pair, F.lit(True).alias("_adds"))
                .unionByName(meant.union(pair_ends.select("seq", *pair)).withColumn("_adds", F.lit(False)))
                .unionByName(originals.select(F.lit(-1).cast("long").alias("seq"), *pair, F.lit(True).alias("_adds"))))
    before = lag_in_groups(timeline, pair, "seq", "_adds", "_before")
    opening = before.where(F.col("_adds") & (F.col("seq") >= 0) & ~F.coalesce("_before", F.lit(False)))
    return number_rows(opening.select("seq", *pair), [F.col("seq").asc()], out="new_id", start=start_id).select(
        "seq", "new_id", *pair)


def apply_mapping_requests(requests: DataFrame, risks: DataFrame, categories: DataFrame, controls: DataFrame,
                           mappings: DataFrame, logs: DataFrame, ops=("add", "remove")) -> ChangeSet:
    """Mapping additions and removals applied in seq order, each seeing the earlier ones' effects."""
    spark = requests.sparkSession
    ensure_checkpoint_dir(spark)
    reqs = requests.where(F.col("op").isin(*ops)) if len(ops) < 2 else requests
    r = _mapping_requests(reqs, risks, categories, controls).checkpoint()
    pair = ["risk_id", "control_id"]
    originals = mappings.select("mapping_id", *pair)
    adds = r.where((F.col("op") == "add") & F.col("_static").isNull())
    eligible = adds.where(F.col("_control_ok")).select("seq", *pair)
    removes = r.where((F.col("op") == "remove") & F.col("_static").isNull()).select(
        "seq", "risk_id", "mapping_id")
    # removals naming a mapping that existed before the batch (its risk must match)
    orig_targets = (removes.join(originals.withColumnRenamed("risk_id", "_mrisk"), "mapping_id")
                    .where(F.col("_mrisk") == F.col("risk_id"))
                    .select("seq", "mapping_id", "risk_id", "control_id")).checkpoint()
    # each stored mapping goes with the first removal that names it
    removed = orig_targets.groupBy("mapping_id", *pair).agg(F.min("seq").alias("seq")).checkpoint()
    # only pairs the batch touches matter: the rounds below never see the whole mapping table
    touched = adds.select(*pair).unionByName(removed.select(*pair)).distinct()
    stored = originals.join(touched, pair, "left_semi").groupBy(*pair).agg(F.count(F.lit(1)).alias("_stored"))
    stored = stored.checkpoint()
    before = stored.select(*pair)
    # a pair stored more than once stays mapped until the last of its mappings is removed
    pair_ends = (removed.groupBy(*pair).agg(F.count(F.lit(1)).alias("_removed"), F.max("seq").alias("seq"))
                 .join(stored, pair).where(F.col("_removed") == F.col("_stored"))
                 .select("seq", *pair, F.lit(-1).cast("long").alias("_target")))
    start_id = next_id_after(mappings, "mapping_id")
    # a removal can only name an id this batch creates if it lies in (highest id, highest id + adds];
    # without such removals one pass is already the fixpoint
    window = start_id.crossJoin(eligible.agg(F.count(F.lit(1)).alias("_adds")))
    naming_new = (removes.crossJoin(window)
                  .where((F.col("mapping_id") >= F.col("_start"))
                         & (F.col("mapping_id") < F.col("_start") + F.col("_adds"))).select(*removes.columns)).checkpoint()
    may_name_new = not naming_new.isEmpty()
    if may_name_new:
        assigned = _expected_ids(eligible, before, pair_ends, naming_new, start_id).checkpoint()
    else:
        assigned = spark.createDataFrame([], "seq long, new_id long, risk_id long, control_id long")
    while True:
        new_targets = (removes.join(assigned.select(F.col("seq").alias("_aseq"), F.col("new_id").alias("mapping_id"),
                                                    F.col("risk_id").alias("_arisk"), "control_id"), "mapping_id")
                       .where((F.col("_arisk") == F.col("risk_id")) & (F.col("_aseq") < F.col("seq")))
                       .select("seq", "risk_id", "control_id", F.col("_aseq").alias("_target")))
        targets = pair_ends.unionByName(new_targets)
        starts, ends = _epochs(eligible, targets, before)
        opened = starts.where(F.col("_start") >= 0).select(F.col("_start").alias("seq"))
        numbered = number_rows(opened, [F.col("seq").asc()], out="new_id", start=start_id)
        new_assigned = numbered.join(eligible, "seq").select("seq", "new_id", *pair).checkpoint()
        if not may_name_new:
            assigned = new_assigned
            break
        differs = new_assigned.join(assigned.select("seq", F.col("new_id").alias("_old")), "seq", "full_outer")
        changed = differs.where(~F.col("new_id").eqNullSafe(F.col("_old"))).limit(1).count() > 0
        assigned = new_assigned
        if not changed:
            break
    closed_by = (ends.where(F.col("_start") >= 0).select(F.col("_end").alias("seq"))
                 .unionByName(removed.select("seq")).withColumn("_closes", F.lit(True)))
    # is the pair mapped when an add arrives?  an epoch [start, end) covering its seq says yes
    epochs = starts.join(ends, [*pair, "_start"], "left")
    add_rows = adds.select("seq", *pair)
    covered = (add_rows.join(epochs, pair)
               .where((F.col("_start") < F.col("seq")) & (F.col("_end").isNull() | (F.col("_end") > F.col("seq"))))
               .select("seq").distinct().withColumn("_mapped", F.lit(True)))
    out = (r.join(assigned.select("seq", "new_id"), "seq", "left")
           .join(closed_by, "seq", "left").join(covered, "seq", "left"))
    is_add = F.col("op") == "add"
    dynamic = (F.when(is_add & F.col("new_id").isNotNull(), F.lit(None).cast("string"))
               .when(is_add & F.coalesce(F.col("_mapped"), F.lit(False)), F.lit("exists"))
               .when(is_add & ~F.col("_control_ok"), F.lit("unknown_control"))
               .when(is_add, F.lit("exists"))
               .when(F.coalesce(F.col("_closes"), F.lit(False)), F.lit(None).cast("string"))
               .otherwise(F.lit("no_match")))
    reason = F.coalesce(F.col("_static"), dynamic)
    out = out.withColumn("reject_reason", reason).withColumn("applied", F.col("reject_reason").isNull()).checkpoint()
    results = out.select(
        "seq", "op", "risk_id", "control_id",
        F.when(is_add, F.col("new_id")).otherwise(F.col("mapping_id")).alias("mapping_id"),
        F.when(is_add & F.col("applied"), F.coalesce("mapping_type", F.lit(DEFAULT_MAPPING_TYPE)))
        .alias("mapping_type"),
        "applied", "reject_reason", "user_id", "ip_address", "requested_at", "risk_code", "control_code",
        F.col("mapping_id").alias("_requested_mapping_id"))

    # new mapping version: originals not closed, plus opened mappings not closed
    kept = mappings.join(removed.select("mapping_id"), "mapping_id", "left_anti").select(*mappings.columns)
    still_open = starts.where(F.col("_start") >= 0).join(ends.select(*pair, "_start"), [*pair, "_start"], "left_anti")
    added = (results.where(F.col("applied") & is_add)
             .join(still_open.select(F.col("_start").alias("seq")), "seq", "left_semi")
             .select("mapping_id", "risk_id", "control_id", "mapping_type", F.col("user_id").alias("mapped_by"),
                     F.col("requested_at").alias("mapped_at")))
    new_mappings = kept.unionByName(added)

    applied = results.where(F.col("applied"))
    by = F.col("user_id").cast("string")
    mapped = applied.where(is_add).select(
        "seq", "user_id", F.lit("RISK_CONTROL_MAPPED").alias("action"),
        F.lit("risk_compliance_mapping").alias("entity_type"), F.col("risk_id").alias("entity_id"),
        audit_details("RISK_CONTROL_MAPPED", risk_code=F.col("risk_code"), control=F.col("control_code"),
                      mapping_type=F.col("mapping_type"), mapped_by=by).alias("details"),
        "ip_address", F.col("requested_at").alias("created_at"))
    unmapped = applied.where(F.col("op") == "remove").select(
        "seq", "user_id", F.lit("RISK_CONTROL_UNMAPPED").alias("action"),
        F.lit("risk_compliance_mapping").alias("entity_type"), F.col("risk_id").alias("entity_id"),
        audit_details("RISK_CONTROL_UNMAPPED", risk_code=F.col("risk_code"),
                      mapping_id=F.col("mapping_id").cast("string"), removed_by=by).alias("details"),
        "ip_address", F.col("requested_at").alias("created_at"))
    pending = mapped.unionByName(unmapped)
    rejects = reqs.join(results.where(~F.col("applied")).select("seq", "reject_reason"), "seq")
    return ChangeSet(results, {"risk_compliance_mapping": new_mappings}, number_events(pending, logs), rejects,
                     pending)



# White space that Python's str.strip() removes, as a regular-expression class.
_SQL_WS = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _sql_strip(column: str) -> str:
    return f"coalesce(regexp_replace({column}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'), '')"


VALIDATE_RISKS_SQL = f"""
WITH s AS (
  SELECT seq, treatment_type IS NULL AS no_treatment, {_sql_strip("risk_title")} AS title,
         {_sql_strip("category_id")} AS cat, {_sql_strip("risk_owner_id")} AS owner,
         {_sql_strip("probability")} AS p, {_sql_strip("impact")} AS i,
         {_sql_strip("treatment_type")} AS t, {_sql_strip("review_date")} AS d
  FROM risk_submissions),
v AS (
  SELECT *,
         CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS BIGINT) BETWEEN 1 AND 5
              THEN TRY_CAST(p AS INT) END AS pv,
         CASE WHEN regexp_full_match(i, '[+-]?[0-9]+') AND TRY_CAST(i AS BIGINT) BETWEEN 1 AND 5
              THEN TRY_CAST(i AS INT) END AS iv,
         CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(d AS DATE) END AS dv
  FROM s)
SELECT seq, title AS risk_title, pv AS probability, iv AS impact,
       CASE WHEN no_treatment THEN 'Mitigate' ELSE t END AS treatment_type, dv AS review_date,
       CASE WHEN length(title) < 5 THEN 'title'
            WHEN cat = '' OR owner = '' THEN 'required'
            WHEN pv IS NULL OR iv IS NULL THEN 'score'
            WHEN d <> '' AND dv IS NULL THEN 'review_date' END AS reject_reason
FROM v
"""
