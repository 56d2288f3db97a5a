"""Fleet health, cloud-inventory audit, instance selection and log mining jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.operators import fleet, logs
from crawlkit.sources.tables import read_table


def _snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cluster_snapshots")


def node_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per health snapshot: node count, not-ready nodes and whether all nodes are ready."""
    return fleet.node_readiness(_snapshots(spark, base_dir))


def core_component_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot and core component: ready system pods and health."""
    return fleet.core_component_health(_snapshots(spark, base_dir))


def nodegroup_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot: node-group health and one error line per issue."""
    return fleet.nodegroup_health(_snapshots(spark, base_dir))


def cluster_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health record, verdict and action of every snapshot."""
    return fleet.cluster_verdict(_snapshots(spark, base_dir))


def fleet_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current verdict of every configured cluster and the fleet-wide flag."""
    return fleet.fleet_verdict(fleet.cluster_verdict(_snapshots(spark, base_dir)),
                               read_table(spark, base_dir, "clusters"))


def orphan_interfaces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detached network interfaces still tagged with a crawler key."""
    return fleet.orphan_interfaces(read_table(spark, base_dir, "cloud_resources")).drop("tags")


def stale_discovery_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discovery-tagged security groups and subnets outside their cluster's VPC."""
    return fleet.stale_discovery_tags(read_table(spark, base_dir, "cloud_resources"),
                                      read_table(spark, base_dir, "clusters"))


def leftover_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live instances still belonging to each cluster, under both ownership rules."""
    return fleet.leftover_instances(read_table(spark, base_dir, "cloud_resources"),
                                    read_table(spark, base_dir, "clusters"))


def fleet_cleanup_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per configured cluster: what destroy-time cleanup would remove."""
    res = read_table(spark, base_dir, "cloud_resources")
    clusters = read_table(spark, base_dir, "clusters")
    names = clusters.select(F.col("name").alias("cluster")).distinct()
    left = fleet.leftover_instances(res, clusters).filter(F.col("mode") == "hook").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("leftover_instances"))
    stale = fleet.stale_discovery_tags(res, clusters).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("stale_tags"))
    orphans = fleet.orphan_interfaces(res).select(
        "resource_id", F.explode(F.transform("matched_keys", lambda k: F.try_element_at(F.col("tags"), k)))
        .alias("cluster")).distinct()
    orphans = orphans.groupBy("cluster").agg(F.count(F.lit(1)).alias("orphan_interfaces"))
    out = names.join(left, "cluster", "left").join(stale, "cluster", "left").join(orphans, "cluster", "left")
    return out.select("cluster", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("leftover_instances", "stale_tags", "orphan_interfaces")])


def state_address_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """State addresses naming Kubernetes-side resources."""
    return logs.state_address_match(read_table(spark, base_dir, "command_logs"))


def non_running_pods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pods of every snapshot whose phase is not Running."""
    return fleet.non_running_pods(_snapshots(spark, base_dir))


def pod_exit_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exit code of every container of every snapshot pod."""
    return fleet.pod_exit_codes(_snapshots(spark, base_dir))


def tainted_snapshot_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot nodes that carry a taints list, with their keys."""
    return fleet.nodes_with_taints(_snapshots(spark, base_dir))


def eligible_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers meeting every requirement of the crawler node pool."""
    out = fleet.eligible_instances(read_table(spark, base_dir, "instance_offers"))
    return out.select("offer_id", "region", "instance_type", "cpu", "memory_gib", "price")


def cheapest_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five cheapest eligible offers per region that fit one crawler pod."""
    return fleet.cheapest_instances(fleet.eligible_instances(read_table(spark, base_dir, "instance_offers")))


def lock_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """State-lock ids of failed infrastructure runs."""
    return logs.extract_lock_ids(read_table(spark, base_dir, "command_logs"))


def error_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last five error lines of failed runs with a resource-in-use error."""
    return logs.error_digest(read_table(spark, base_dir, "command_logs"))


def deletion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deleted jobs, pods and node claims per successful cleanup run."""
    out = logs.count_deletions(read_table(spark, base_dir, "command_logs"))
    return out.select("run_id", "kind", F.col("deleted").cast("long"))


def log_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last 100 output lines of every command run."""
    return logs.log_tail(read_table(spark, base_dir, "command_logs"))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_READY_NODE = "len(list_filter(coalesce(n.conditions, []), lambda c: c.type = 'Ready' AND c.status = 'True')) > 0"
_READY_POD = "len(list_filter(coalesce(p.conditions, []), lambda c: c.type = 'Ready' AND c.status IS DISTINCT FROM 'True')) = 0"
_PROBED = "found IS TRUE AND status = 'ACTIVE'"

NODE_READINESS_SQL = f"""
SELECT snapshot_id, cluster, snapshot_ts,
  CASE WHEN {_PROBED} AND nodes IS NOT NULL THEN len(nodes) END::INTEGER AS node_count,
  CASE WHEN {_PROBED} AND nodes IS NOT NULL THEN len(list_filter(nodes, lambda n: NOT ({_READY_NODE}))) END::INTEGER
    AS not_ready,
  CASE WHEN {_PROBED} AND nodes IS NOT NULL THEN len(list_filter(nodes, lambda n: NOT ({_READY_NODE}))) = 0
       ELSE false END AS nodes_ready
FROM cluster_snapshots
"""

_CORE_SQL = f"""
comp AS (SELECT unnest(['coredns', 'aws-node', 'kube-proxy']) AS component),
core AS (
  SELECT s.snapshot_id, c.component,
    CASE WHEN s.found IS TRUE AND s.status = 'ACTIVE' AND s.nodes IS NOT NULL AND s.pods IS NOT NULL
         THEN len(list_filter(s.pods, lambda p: p.namespace = 'kube-system' AND contains(p.name, c.component)
                                          AND {_READY_POD}))
         ELSE 0 END::INTEGER AS ready_pods
  FROM cluster_snapshots s, comp c)"""

CORE_COMPONENT_HEALTH_SQL = f"""
WITH {_CORE_SQL}
SELECT snapshot_id, component, ready_pods, ready_pods > 0 AS healthy FROM core
"""

_GROUPS_SQL = f"""
ng AS (
  SELECT snapshot_id,
    CASE WHEN {_PROBED} AND nodegroups IS NOT NULL
         THEN len(list_filter(nodegroups, lambda g: len(coalesce(g.issues, [])) > 0)) = 0 ELSE false END
      AS node_groups_healthy,
    CASE WHEN {_PROBED} AND nodegroups IS NOT NULL
         THEN list_sort(flatten(list_transform(nodegroups, lambda g: list_transform(coalesce(g.issues, []),
                lambda i: 'Node group ' || coalesce(g.name, '') || ': ' || coalesce(i.message, 'Unknown issue')))))
         ELSE []::VARCHAR[] END AS errors
  FROM cluster_snapshots)"""

NODEGROUP_HEALTH_SQL = f"""
WITH {_GROUPS_SQL}
SELECT snapshot_id, node_groups_healthy, errors FROM ng
"""

_VERDICT_SQL = f"""{_CORE_SQL}, {_GROUPS_SQL},
cp AS (SELECT snapshot_id, bool_and(ready_pods > 0) AS core_ok FROM core GROUP BY snapshot_id),
v0 AS (
  SELECT s.snapshot_id, s.cluster, s.snapshot_ts, s.status, s.found,
    CASE WHEN s.found IS TRUE AND s.status = 'ACTIVE' THEN s.api_accessible ELSE false END AS api_accessible,
    CASE WHEN s.found IS TRUE AND s.status = 'ACTIVE' THEN s.auth_working ELSE false END AS auth_working,
    CASE WHEN s.found IS TRUE AND s.status = 'ACTIVE' AND s.nodes IS NOT NULL
         THEN len(list_filter(s.nodes, lambda n: NOT ({_READY_NODE}))) = 0 ELSE false END AS nodes_ready,
    ng.node_groups_healthy,
    CASE WHEN s.found IS TRUE AND s.status = 'ACTIVE' THEN cp.core_ok ELSE false END AS core_pods_healthy
  FROM cluster_snapshots s JOIN ng USING (snapshot_id) JOIN cp USING (snapshot_id)),
v AS (
  SELECT *, coalesce(status = 'ACTIVE' AND api_accessible AND auth_working AND node_groups_healthy, false) AS healthy
  FROM v0),
verdict AS (
  SELECT *, CASE WHEN found IS NOT TRUE THEN 'create' WHEN healthy THEN 'reuse'
                 WHEN status = 'DELETING' THEN 'wait' ELSE 'recreate' END AS action FROM v)"""

CLUSTER_VERDICT_SQL = f"""
WITH {_VERDICT_SQL}
SELECT snapshot_id, cluster, snapshot_ts, status, api_accessible, auth_working, nodes_ready, node_groups_healthy,
       core_pods_healthy, healthy, action FROM verdict
"""

FLEET_VERDICT_SQL = f"""
WITH {_VERDICT_SQL},
latest AS (SELECT cluster, arg_max(snapshot_id, (snapshot_ts, snapshot_id)) AS snapshot_id FROM verdict GROUP BY cluster),
f AS (SELECT c.name AS cluster, l.snapshot_id, coalesce(v.healthy, false) AS healthy, coalesce(v.action, 'create') AS action
      FROM (SELECT DISTINCT name FROM clusters) c LEFT JOIN latest l ON l.cluster = c.name
      LEFT JOIN verdict v ON v.snapshot_id = l.snapshot_id)
SELECT cluster, snapshot_id, healthy, action, bool_and(healthy) OVER () AS fleet_healthy FROM f
"""

ORPHAN_INTERFACES_SQL = """
SELECT resource_id, region, vpc_id,
       list_sort(list_filter(map_keys(tags), lambda k: k IN ('cni/legacy-owner', 'crawler/eni'))) AS matched_keys
FROM cloud_resources
WHERE kind = 'network-interface' AND state = 'available'
  AND len(list_filter(coalesce(map_keys(tags), []), lambda k: k IN ('cni/legacy-owner', 'crawler/eni'))) > 0
"""

STALE_DISCOVERY_TAGS_SQL = """
SELECT c.name AS cluster, r.resource_id, r.kind, r.vpc_id
FROM cloud_resources r JOIN clusters c
  ON r.tags['karpenter.sh/discovery'] = c.name AND r.region = c.region
WHERE r.kind IN ('security-group', 'subnet') AND r.vpc_id IS NOT NULL AND r.vpc_id <> c.vpc_id
"""

_LEFTOVER_SQL = """
inst AS (SELECT * FROM cloud_resources WHERE kind = 'instance' AND state IN ('running', 'pending', 'stopping', 'stopped')),
pairs AS (SELECT c.name AS cluster, i.resource_id, i.state, i.tags['kubernetes.io/cluster/' || c.name] AS own,
                 i.tags['karpenter.sh/discovery'] AS disc
          FROM inst i JOIN clusters c ON i.region = c.region),
leftover AS (
  SELECT cluster, 'owned' AS mode, resource_id, state FROM pairs WHERE own = 'owned'
  UNION ALL
  SELECT cluster, 'hook', resource_id, state FROM pairs WHERE own IN ('owned', 'shared') OR disc = cluster)"""

LEFTOVER_INSTANCES_SQL = f"""
WITH {_LEFTOVER_SQL}
SELECT cluster, mode, resource_id, state FROM leftover
"""

FLEET_CLEANUP_AUDIT_SQL = f"""
WITH {_LEFTOVER_SQL},
stale AS ({STALE_DISCOVERY_TAGS_SQL}),
orph AS (SELECT DISTINCT r.resource_id, r.tags[k] AS cluster FROM cloud_resources r,
         unnest(['cni/legacy-owner', 'crawler/eni']) AS t(k)
         WHERE r.kind = 'network-interface' AND r.state = 'available' AND list_contains(map_keys(r.tags), k))
SELECT c.name AS cluster,
  (SELECT count(*) FROM leftover l WHERE l.cluster = c.name AND l.mode = 'hook')::BIGINT AS leftover_instances,
  (SELECT count(*) FROM stale s WHERE s.cluster = c.name)::BIGINT AS stale_tags,
  (SELECT count(DISTINCT resource_id) FROM orph o WHERE o.cluster = c.name)::BIGINT AS orphan_interfaces
FROM (SELECT DISTINCT name FROM clusters) c
"""

_SNAP_PODS_SQL = """
pods AS (SELECT snapshot_id, unnest(range(len(pods)))::INTEGER AS pod_index, unnest(pods) AS p
         FROM cluster_snapshots WHERE pods IS NOT NULL)"""

NON_RUNNING_PODS_SQL = f"""
WITH {_SNAP_PODS_SQL}
SELECT snapshot_id, pod_index, p.namespace AS namespace, p.name AS pod, p.phase AS phase
FROM pods WHERE p.phase IS DISTINCT FROM 'Running'
"""

POD_EXIT_CODES_SQL = f"""
WITH {_SNAP_PODS_SQL},
c AS (SELECT snapshot_id, pod_index, p.name AS pod, p.phase AS phase,
             unnest(range(len(p.containers)))::INTEGER AS container_index, unnest(p.containers) AS c
      FROM pods WHERE p.containers IS NOT NULL)
SELECT snapshot_id, pod_index, container_index, pod, phase, c.name AS container, c.exit_code AS exit_code FROM c
"""

TAINTED_SNAPSHOT_NODES_SQL = """
WITH n AS (SELECT snapshot_id, unnest(range(len(nodes)))::INTEGER AS node_index, unnest(nodes) AS n
           FROM cluster_snapshots WHERE nodes IS NOT NULL)
SELECT snapshot_id, node_index, n.name AS node, len(n.taints)::INTEGER AS n_taints,
       list_sort(list_transform(n.taints, lambda t: t.key)) AS taint_keys
FROM n WHERE n.taints IS NOT NULL
"""

_ELIGIBLE_SQL = """
eligible AS (
  SELECT offer_id, region, attrs['node.kubernetes.io/instance-type'] AS instance_type, cpu, memory_gib, price
  FROM instance_offers
  WHERE attrs['karpenter.sh/capacity-type'] = 'spot'
    AND attrs['karpenter.k8s.aws/instance-category'] IN ('m', 'r', 't', 'c')
    AND regexp_full_match(attrs['karpenter.k8s.aws/instance-generation'], '[0-9]+')
    AND TRY_CAST(attrs['karpenter.k8s.aws/instance-generation'] AS DOUBLE) > 5
    AND attrs['kubernetes.io/arch'] = 'arm64'
    AND attrs['kubernetes.io/os'] = 'linux')"""

ELIGIBLE_INSTANCES_SQL = f"""
WITH {_ELIGIBLE_SQL}
SELECT offer_id, region, instance_type, cpu, memory_gib, price FROM eligible
"""

CHEAPEST_INSTANCES_SQL = f"""
WITH {_ELIGIBLE_SQL}
SELECT region, rank, offer_id, instance_type, price FROM (
  SELECT region, (row_number() OVER (PARTITION BY region ORDER BY price, offer_id))::INTEGER AS rank, offer_id,
         instance_type, price
  FROM eligible WHERE cpu IS NOT NULL AND price IS NOT NULL AND cpu >= 0.9 AND memory_gib >= 7)
WHERE rank <= 5
"""

_LINES_SQL = """lines AS (SELECT DISTINCT ON (run_id, line_no) * FROM command_logs)"""

STATE_ADDRESS_MATCH_SQL = f"""
WITH {_LINES_SQL}
SELECT run_id, line_no, line AS address FROM lines
WHERE kind = 'state_list' AND line <> ''
  AND (contains(line, 'helm_release') OR contains(line, 'kubectl_manifest') OR contains(line, 'kubernetes_'))
"""

DELETION_COUNTS_SQL = f"""
WITH {_LINES_SQL}
SELECT run_id, any_value(kind) AS kind, count(*) FILTER (WHERE contains(line, 'deleted'))::BIGINT AS deleted
FROM lines WHERE kind IN ('delete_jobs', 'delete_pods', 'delete_nodeclaims') AND exit_code = 0
GROUP BY run_id
"""

LOG_TAIL_SQL = f"""
WITH {_LINES_SQL}
SELECT run_id, line_no, line FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) AS rn FROM lines) WHERE rn <= 100
"""

ERROR_DIGEST_SQL = f"""
WITH {_LINES_SQL},
runs AS (SELECT run_id, any_value(kind) AS kind FROM lines WHERE exit_code <> 0
         GROUP BY run_id HAVING bool_or(contains(line, 'ResourceInUseException'))),
errs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) AS rn FROM lines
                        WHERE contains(line, 'Error:') OR contains(line, 'ResourceInUseException')) WHERE rn <= 5),
d AS (SELECT run_id, string_agg(line, ' ' ORDER BY line_no) AS digest FROM errs GROUP BY run_id)
SELECT r.run_id, r.kind, coalesce(d.digest, '') AS digest,
       contains(coalesce(d.digest, ''), 'ResourceInUseException') AND contains(coalesce(d.digest, ''), 'access entry')
         AS conflict
FROM runs r LEFT JOIN d USING (run_id)
"""

# Python's whitespace set as an RE2 class.
_WS_RE2 = r"[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

LOCK_IDS_SQL = f"""
WITH {_LINES_SQL},
runs AS (SELECT run_id, any_value(kind) AS kind, string_agg(line, chr(10) ORDER BY line_no) AS text
         FROM lines WHERE exit_code <> 0 GROUP BY run_id)
SELECT run_id, kind,
  coalesce(nullif(regexp_extract(text, 'ID:{_WS_RE2}+([a-f0-9-]+)', 1), ''),
           nullif(regexp_extract(text, 'lock ID{_WS_RE2}+"([a-f0-9-]+)"', 1), '')) AS lock_id
FROM runs
WHERE contains(text, 'Error acquiring the state lock') OR contains(text, 'Error releasing the state lock')
"""
