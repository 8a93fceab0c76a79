"""Reports on cloud resource changes, who made them and their security risks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.expressions import once
from auditlake.functions.json_values import (
    get_elements,
    is_object,
    parse_object,
    get_scalar,
    get_string,
    get_value,
)
from auditlake.functions.times import seconds_between
from auditlake.operators.events import (
    first_deliveries,
    is_change,
    selective_first_deliveries,
    resource_arns,
    is_successful_call,
)
from auditlake.operators.timelines import with_neighbour
from auditlake.sources.tables import read_table
from auditlake.workspace import stored

OPEN_CIDRS = ("0.0.0.0/0", "::/0")

_EVENT_ORDER = ("event_time", "event_id")


def find_logging_gaps(events: DataFrame) -> DataFrame:
    """Find the intervals when a trail's logging was disabled, from a stop to the next start.

    Logging is assumed to be enabled initially. Calls that do not change the state are ignored.
    """
    is_stop = F.col("is_stop")
    logging_calls = _explode_resource_calls(
        events,
        is_successful_call("StopLogging", "StartLogging"),
        resource_arns("Trail"),
        (F.col("event_name") == "StopLogging").alias("is_stop"),
    )
    transitions = with_neighbour(
        logging_calls, ["arn"], _EVENT_ORDER, is_stop, "was_off"
    ).filter(is_stop != F.coalesce("was_off", F.lit(False)))
    call_details = F.struct("event_time", "principal")
    return (
        with_neighbour(
            transitions, ["arn"], _EVENT_ORDER, call_details, "start", following=True
        )
        .filter(is_stop)
        .selectExpr(
            "arn AS trail_arn",
            "event_id AS stop_event_id",
            "event_time AS stopped_at",
            "principal AS stopped_by",
            "start.event_time AS started_at",
            "start.principal AS started_by",
        )
    )


def find_open_ingress_rules(events: DataFrame) -> DataFrame:
    """Find ingress rules that were opened to the entire internet."""
    request, rule = F.col("request"), F.col("rule")
    ip_ranges = get_elements(rule, "$.ipRanges.items")

    def parse_port(path: str) -> Column:
        raw_port = F.coalesce(
            get_string(rule, path), get_scalar(rule, path, "long").cast("string")
        )
        return F.when(raw_port.rlike(r"\A[0-9]{1,5}\z"), raw_port.cast("int"))

    return (
        _with_request(events, "AuthorizeIngress")
        .select(
            "*",
            F.posexplode(get_elements(request, "$.ipPermissions.items")).alias(
                "rule_no", "rule"
            ),
        )
        .filter(
            F.exists(
                ip_ranges, lambda item: get_string(item, "$.cidrIp").isin(*OPEN_CIDRS)
            )
        )
        .select(
            "event_id",
            "rule_no",
            "event_time",
            "principal",
            get_string(request, "$.groupId").alias("group_id"),
            get_string(rule, "$.ipProtocol").alias("protocol"),
            parse_port("$.fromPort").alias("from_port"),
            parse_port("$.toPort").alias("to_port"),
        )
    )


def bucket_policies(events: DataFrame) -> DataFrame:
    """Summarize each bucket's latest policy, counting the statements that allow public access.

    The policy may be a JSON object or a JSON-encoded string.
    """
    request = F.col("request")
    statements = F.col("statements")
    policy = F.coalesce(
        parse_object(get_string(request, "$.policy")), get_value(request, "$.policy")
    )

    def is_public(statement: Column) -> Column:
        is_allow = get_string(statement, "$.Effect") == "Allow"
        return is_allow & (get_string(statement, "$.Principal") == "*")

    def count_statements(predicate: Callable[[Column], Column]) -> Column:
        return F.coalesce(F.array_size(F.filter(statements, predicate)), F.lit(0))

    policy_summary = F.struct(
        "event_id",
        F.col("event_time").alias("set_at"),
        F.col("principal").alias("set_by"),
        count_statements(lambda statement: is_object(statement)).alias("n_statements"),
        count_statements(is_public).alias("n_public"),
    )
    return (
        _with_request(events, "PutBucketPolicy")
        .withColumn("bucket_name", get_string(request, "$.bucketName"))
        .filter(F.col("bucket_name").isNotNull())
        .withColumn("statements", get_elements(policy, "$.Statement"))
        .select("bucket_name", *_EVENT_ORDER, policy_summary.alias("setting"))
        .groupBy("bucket_name")
        .agg(F.max_by("setting", F.struct(*_EVENT_ORDER)).alias("setting"))
        .select("bucket_name", "setting.*")
    )


def last_changes(events: DataFrame) -> DataFrame:
    """Return each resource's latest change, with counts of its changes and distinct principals."""
    columns = ("event_time", "principal", "event_name", resource_arns().alias("arns"))
    latest_change = F.max("last")
    return (
        first_deliveries(events, *columns, where=is_change())
        .withColumn("arn", F.explode("arns"))
        .groupBy("arn", "principal")
        .agg(
            F.max(F.struct(*_EVENT_ORDER, "event_name", "principal")).alias("last"),
            F.count("*").alias("n"),
        )
        .groupBy("arn")
        .agg(
            latest_change["event_id"].alias("event_id"),
            latest_change["event_time"].alias("changed_at"),
            latest_change["event_name"].alias("event_name"),
            latest_change["principal"].alias("principal"),
            F.sum("n").alias("n_changes"),
            F.count("principal").alias("n_principals"),
        )
    )


def compute_instance_lifetimes(events: DataFrame) -> DataFrame:
    """Compute each instance's lifetime, from first launch to the first termination at or after it.

    ``state`` is ``running``, ``terminated`` or, if no launch was logged, ``no_launch``.
    """
    is_launch = F.col("is_launch")
    launched_at = F.col("launched_at")
    calls = _explode_resource_calls(
        events,
        is_successful_call("RunInstances", "TerminateInstances"),
        resource_arns("Instance"),
        (F.col("event_name") == "RunInstances").alias("is_launch"),
    )
    calls = stored(calls)
    first_launch = F.min(F.when(is_launch, F.struct(*_EVENT_ORDER, "principal")))
    instances = calls.groupBy("arn").agg(
        first_launch["event_time"].alias("launched_at"),
        first_launch["principal"].alias("launched_by"),
    )
    event_time = F.col("event_time")
    terminated_at = F.col("terminated_at")
    is_valid_termination = ~is_launch & (
        launched_at.isNull() | (event_time >= launched_at)
    )
    state = (
        F.when(launched_at.isNull(), "no_launch")
        .when(terminated_at.isNull(), "running")
        .otherwise("terminated")
    )
    return (
        calls.join(stored(instances), "arn")
        # Grouping directly by the join key would prevent Spark from splitting skewed partitions.
        .groupBy(F.struct(*instances.columns).alias("machine"))
        .agg(F.min(F.when(is_valid_termination, event_time)).alias("terminated_at"))
        .select("machine.*", "terminated_at")
        .withColumn("state", state)
        .withColumn("lifetime_seconds", seconds_between(launched_at, terminated_at))
    )


def _explode_resource_calls(
    events: DataFrame, condition: Column, arns: Column, extra_col: Column
) -> DataFrame:
    columns = ("event_time", "principal", extra_col, arns.alias("arns"))
    calls = selective_first_deliveries(events, *columns, where=condition)
    return calls.withColumn("arn", F.explode("arns")).drop("arns")


def _with_request(events: DataFrame, action: str) -> DataFrame:
    columns = ("event_time", "principal", "request_parameters")
    calls = selective_first_deliveries(
        events, *columns, where=is_successful_call(action)
    )
    request = once(parse_object(F.col("request_parameters")))
    return calls.withColumn("request", request).drop("request_parameters")


def logging_off_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each trail's logging was disabled, and by whom."""
    return find_logging_gaps(read_table(spark, data_dir, "audit_events"))


def open_ingress_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingress rules that were opened to the entire internet."""
    return find_open_ingress_rules(read_table(spark, data_dir, "audit_events"))


def public_bucket_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bucket's latest policy allows public access."""
    return bucket_policies(read_table(spark, data_dir, "audit_events"))


def resource_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest change to each resource."""
    return last_changes(read_table(spark, data_dir, "audit_events"))


def instance_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each instance's lifetime and whether it is still running."""
    return compute_instance_lifetimes(read_table(spark, data_dir, "audit_events"))
