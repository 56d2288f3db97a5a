"""Declared schemas of the tables the jobs read and write.

Raw crawl output is always read with these schemas, never inferred, so a
stray file with drifted types fails loudly instead of changing the plan.
"""

from pyspark.sql.types import StructType

_COND = "array<struct<type:string,status:string>>"

TABLE_DDL = {
    "crawl_records": (
        "record_id bigint, url string, site string, stage string, fetched_at timestamp, "
        "written_at timestamp, status int, content_type string, body string, is_hidden boolean, "
        "fetch_error string, round_id int"
    ),
    "curated_pages": (
        "url_key string, record_id bigint, url string, site string, stage string, fetched_at timestamp, "
        "written_at timestamp, status int, content_type string, body string, is_hidden boolean, "
        "fetch_error string, round_id int, host string, content_hash string"
    ),
    "site_files": (
        "file_id bigint, url string, fetched_at timestamp, status int, content_type string, "
        "body binary, is_hidden boolean"
    ),
    "clusters": (
        "workspace string, name string, region string, vpc_id string, azs array<string>, "
        "tiers map<string,array<string>>"
    ),
    "monitor_events": (
        "event_id bigint, ts timestamp, received_at timestamp, cluster string, node string, "
        "node_ip string, pod string, kind string, exit_code int"
    ),
    "stage_runs": "run_id bigint, stage string, ts timestamp, status string, usage double, error string",
    "cluster_snapshots": (
        "snapshot_id bigint, cluster string, region string, snapshot_ts timestamp, found boolean, "
        "status string, api_accessible boolean, auth_working boolean, error string, "
        "nodegroups array<struct<name:string,status:string,issues:array<struct<code:string,message:string>>>>, "
        f"nodes array<struct<name:string,conditions:{_COND},"
        "taints:array<struct<key:string,value:string,effect:string>>>>, "
        f"pods array<struct<namespace:string,name:string,node:string,phase:string,conditions:{_COND},"
        "containers:array<struct<name:string,exit_code:int>>>>"
    ),
    "cloud_resources": (
        "resource_id string, kind string, region string, state string, vpc_id string, "
        "tags map<string,string>, created_at timestamp"
    ),
    "instance_offers": (
        "offer_id bigint, region string, attrs map<string,string>, cpu double, memory_gib double, "
        "price decimal(10,4)"
    ),
    "command_logs": "run_id bigint, kind string, exit_code int, line_no int, line string",
    "markdown_docs": "doc_id bigint, path string, text string",
    "storage_objects": "path string, listed_at timestamp, size_bytes bigint, last_modified timestamp",
    "fetch_log": "fetch_id bigint, url string, fetched_at timestamp, status int, content_hash string",
    "domain_rules": "rule_id bigint, domain string, action string",
    "robots_fetches": "file_id bigint, url string, fetched_at timestamp, status int, body binary",
    "feed_responses": "response_id bigint, feed string, round_id int, fetched_at timestamp, body string",
}

SEED_DDL = "url string, host string, priority double, lastmod timestamp, is_hidden boolean"

CURATED_COLUMNS = [f.split()[0] for f in TABLE_DDL["curated_pages"].split(", ")]
CRAWL_COLUMNS = [f.split()[0] for f in TABLE_DDL["crawl_records"].split(", ")]


def schema(name: str) -> StructType:
    """The declared ``StructType`` of table ``name``."""
    return StructType.fromDDL(TABLE_DDL[name])
