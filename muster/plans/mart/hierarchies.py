"""Department and manager hierarchies, modeled as flattened dimensions and bridge tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.hashing import surrogate_key_hash
from muster.functions.text import blank_to_null, is_not_blank
from muster.operators.hierarchy import with_ancestors
from muster.operators.joins import lookup_join, with_exists_flag
from muster.operators.ranking import concat_sorted_by_group, top_n_per_group
from muster.plans.mart.reference_dimensions import get_latest_departments
from muster.plans.mart.worker_dimensions import latest_jobs, latest_profiles
from muster.run import Run
from muster.session import checkpoint

SUPERVISORY_ORG_TABLE = "dim_supervisory_org"
SUPERVISORY_ORG_LAYERS_TABLE = "dim_supervisory_org_layers"
REPORT_TO_TABLE = "dim_report_to"
REPORT_TO_LAYERS_TABLE = "dim_report_to_layers"
CURRENT_DEPARTMENTS_TABLE = "current_departments"

MAX_DEPTH = 15
LEVELS = range(1, MAX_DEPTH + 1)

# Primary keys of the bridge tables, and the columns returned by each load job.
SUPERVISORY_ORG_LAYERS_KEY = ("department_id", "ancestor_id")
REPORT_TO_LAYERS_KEY = ("employee_id", "parent_employee_id")
SUPERVISORY_ORG_DISPLAY_COLUMNS = (
    "department_id",
    "levels_from_top",
    *[f"level_{level}_id" for level in LEVELS],
    "level_1_name",
    "level_1_manager_id",
    "level_1_manager_name",
    "subordinate_ids",
)
SUPERVISORY_ORG_LAYERS_DISPLAY_COLUMNS = (
    *SUPERVISORY_ORG_LAYERS_KEY,
    "ancestor_name",
    "levels_from_parent",
    "is_top",
    "is_bottom",
)
REPORT_TO_DISPLAY_COLUMNS = (
    "employee_id",
    "chain_length",
    "manager_preferred_name",
    *[f"level_{level}_manager_id" for level in LEVELS],
)
REPORT_TO_LAYERS_DISPLAY_COLUMNS = (
    *REPORT_TO_LAYERS_KEY,
    "levels_from_parent",
    "is_direct_report",
    "is_indirect_report",
    "is_top",
    "is_bottom",
)

# Per-level department attributes of the flattened hierarchy, mapped to their source columns.
_LEVEL_ATTRIBUTES = {
    "name": "department_name",
    "wid": "department_wid",
    "manager_id": "owner_ein",
    "manager_name": "owner",
}


def _with_preferred_name(
    df: DataFrame, profiles: DataFrame, worker_id_col: str, output_col: str
) -> DataFrame:
    """Look up the preferred name for ``worker_id_col`` and add it as ``output_col``."""
    return lookup_join(
        df,
        profiles.selectExpr(
            f"worker_id AS {worker_id_col}", f"preferred_full_name AS {output_col}"
        ),
        worker_id_col,
    )


def build_department_tree(departments: DataFrame, *attribute_exprs: str) -> DataFrame:
    """Return each ``department_id`` with ``parent_dept_id``, ``ancestors``, ``is_bottom`` and ``itself``.

    ``itself`` and each ancestor are structs of ``id`` and the ``attribute_exprs``, which are SQL expressions
    over ``departments``. A department whose parent is missing is treated as a root.
    """
    node_expr = (
        f"struct({', '.join(['department_id AS id', *attribute_exprs])}) AS itself"
    )
    nodes = departments.selectExpr("department_id", "parent_dept_id", node_expr)
    parents = nodes.selectExpr("department_id AS parent_dept_id", "itself AS parent")
    return with_ancestors(
        lookup_join(nodes, parents, "parent_dept_id"),
        "department_id",
        "parent",
        MAX_DEPTH,
    )


def build_department_paths(departments: DataFrame, *attribute_exprs: str) -> DataFrame:
    """Extend `build_department_tree` with a ``path`` array from the root down to each department.

    The path is null if it exceeds 15 levels or has no root, e.g. for a department in or below a cycle.
    """
    flagged = with_exists_flag(
        departments, "parent_dept_id", departments.select("department_id"), "has_parent"
    )
    # Checkpoint so the two parent lookups don't share a shuffle, which would stop Spark from splitting skewed partitions.
    nodes = checkpoint(
        flagged.selectExpr(
            "department_id",
            "parent_dept_id",
            "NOT has_parent AS is_top",
            *attribute_exprs,
        )
    )
    return (
        build_department_tree(nodes, *nodes.columns[2:])
        .withColumn("path", F.array_append(F.reverse("ancestors"), F.col("itself")))
        .withColumn(
            "path",
            F.expr(f"if(path[0].is_top AND size(path) <= {MAX_DEPTH}, path, NULL)"),
        )
    )


def _get_latest_department_paths(run: Run) -> DataFrame:
    """Build the paths for the latest departments, including all level attributes."""
    departments = _with_preferred_name(
        get_latest_departments(run), run.shared(latest_profiles), "owner_ein", "owner"
    )
    return build_department_paths(
        departments,
        *[f"{column} AS {field}" for field, column in _LEVEL_ATTRIBUTES.items()],
    )


def _flatten_levels(
    array_col: str, fields: Sequence[str], prefix: str = ""
) -> list[str]:
    """Return SQL expressions that flatten an array of structs into ``level_<n>_<prefix><field>`` columns."""
    return [
        f"get({array_col}, {n - 1}).{field} AS level_{n}_{prefix}{field}"
        for n in LEVELS
        for field in fields
    ]


def flatten_department_hierarchy(paths: DataFrame) -> DataFrame:
    """Return one row per department with its owner, its path flattened to 15 levels, and its direct children."""
    children = paths.filter("department_id != parent_dept_id").selectExpr(
        "parent_dept_id AS department_id", "department_id AS child_id"
    )
    subordinates = concat_sorted_by_group(
        children, "department_id", "child_id", "|", "subordinate_ids"
    )
    return paths.join(subordinates, "department_id", "left").selectExpr(
        "department_id",
        "itself.manager_id AS owner_ein",
        "itself.manager_name AS owner_name",
        "array_size(path) - 1 AS levels_from_top",
        *_flatten_levels("path", ["id", *_LEVEL_ATTRIBUTES]),
        "subordinate_ids",
    )


def _build_bridge(tree: DataFrame, node_col: str, self_col: str) -> DataFrame:
    """Explode to one row per node and ``ancestor``. A root gets a single level 0 row with ``self_col`` as its ancestor."""
    return tree.selectExpr(
        "*", "posexplode_outer(ancestors) AS (place, ancestor)"
    ).selectExpr(
        node_col,
        f"nvl(ancestor, {self_col}) AS ancestor",
        "nvl(place + 1, 0) AS levels_from_parent",
        "place IS NULL AS is_top",
        "is_bottom",
    )


def build_department_bridge(tree: DataFrame) -> DataFrame:
    """Build the department-to-ancestor bridge. Self-referencing departments are excluded, not treated as roots."""
    return _build_bridge(
        tree.filter("NOT department_id <=> parent_dept_id"), "department_id", "itself"
    ).selectExpr(
        "department_id",
        "ancestor.id AS ancestor_id",
        "ancestor.name AS ancestor_name",
        "levels_from_parent",
        "is_top",
        "is_bottom",
    )


def _build_manager_chains(employees: DataFrame, *attribute_cols: str) -> DataFrame:
    """Return each employee's manager chain as ``ancestors``, an array of structs of ``id`` and ``attribute_cols``."""
    manager = F.when(
        is_not_blank("manager_id"),
        F.struct(F.col("manager_id").alias("id"), *attribute_cols),
    )
    return with_ancestors(
        employees.select("employee_id", manager.alias("manager")),
        "employee_id",
        "manager",
        MAX_DEPTH,
    )


def _get_latest_manager_chains(run: Run) -> DataFrame:
    """Build the manager chains from the latest job records, including each manager's ``name``."""
    jobs = _with_preferred_name(
        run.shared(latest_jobs), run.shared(latest_profiles), "manager_id", "name"
    )
    return _build_manager_chains(jobs, "name")


def flatten_manager_hierarchy(chains: DataFrame) -> DataFrame:
    """Return one row per employee with up to 15 manager IDs and names. Level 1 is the direct manager."""
    return chains.selectExpr(
        "employee_id",
        "size(ancestors) AS chain_length",
        "get(ancestors, 0).name AS manager_preferred_name",
        *_flatten_levels("ancestors", ["id", "name"], prefix="manager_"),
    )


def build_manager_bridge(chains: DataFrame) -> DataFrame:
    """Build the bridge table from each employee to every manager in their chain."""
    return _build_bridge(
        chains.withColumn("ancestors", F.col("ancestors.id")),
        "employee_id",
        "employee_id",
    ).selectExpr(
        "employee_id",
        "ancestor AS parent_employee_id",
        "levels_from_parent",
        "levels_from_parent = 1 AS is_direct_report",
        "levels_from_parent > 1 AS is_indirect_report",
        "is_top",
        "is_bottom",
    )


def fill_missing_owners(
    departments: DataFrame, job_feed: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Backfill blank ``owner_ein`` values, record the ``owner_source``, and add the owner's name to the label."""
    active_jobs = job_feed.filter(
        (F.col("worker_status") == "Active") & is_not_blank("manager_id")
    )
    newest_first = [
        F.desc("transaction_effective_date"),
        F.desc("transaction_entry_date"),
        F.desc("manager_id"),
    ]
    managers = top_n_per_group(
        active_jobs, ["supervisory_organization"], newest_first
    ).selectExpr("supervisory_organization AS department_id", "manager_id")
    owner_source = (
        F.when(is_not_blank("owner_ein"), "feed")
        .when(is_not_blank("manager_id"), "backfill")
        .otherwise("none")
    )
    backfilled = departments.join(managers, "department_id", "left").withColumns(
        {
            "owner_ein": F.coalesce(blank_to_null("owner_ein"), "manager_id"),
            "owner_source": owner_source,
        }
    )
    label = F.expr(
        "nvl(department_name || ' (' || owner || ')', dept_name_with_manager_name)"
    )
    with_owner_names = _with_preferred_name(backfilled, profiles, "owner_ein", "owner")
    return with_owner_names.withColumn("dept_name_with_manager_name", label).select(
        *departments.columns, "owner_source"
    )


def _unpivot_levels(flattened: DataFrame, *fields: str) -> DataFrame:
    """Unpivot to one row per ``department_id`` and populated ``level_no``, with the level's ``id`` and ``fields``."""
    levels = [
        F.struct(
            *[F.col(f"level_{n}_{field}").alias(field) for field in ("id", *fields)]
        )
        for n in LEVELS
    ]
    exploded = flattened.select(
        "department_id", F.posexplode(F.array(*levels)).alias("place", "level")
    )
    return exploded.selectExpr(
        "department_id", "place + 1 AS level_no", "level.*"
    ).filter("id IS NOT NULL")


def update_level_owners(flattened: DataFrame, owners: DataFrame) -> DataFrame:
    """Update every level of the flattened hierarchy with the ``owner_ein`` and ``owner_name`` from ``owners``."""
    owners = owners.selectExpr(
        "department_id AS id", "struct(owner_ein, owner_name) AS owner"
    )
    managers = F.map_from_entries(F.collect_list(F.struct("level_no", "owner"))).alias(
        "managers"
    )
    level_owners = lookup_join(_unpivot_levels(flattened), owners, "id")
    direct_owners = owners.selectExpr(
        "id AS department_id", "0 AS level_no", "id", "owner"
    )
    updates = {
        "owner_ein": F.expr("managers[0].owner_ein"),
        "owner_name": F.expr("managers[0].owner_name"),
    }
    for level in LEVELS:
        updates[f"level_{level}_manager_id"] = F.expr(f"managers[{level}].owner_ein")
        updates[f"level_{level}_manager_name"] = F.expr(f"managers[{level}].owner_name")
    by_department = (
        level_owners.unionByName(direct_owners).groupBy("department_id").agg(managers)
    )
    return (
        flattened.join(by_department, "department_id", "left")
        .withColumns(updates)
        .select(*flattened.columns)
    )


def _write_with_surrogate_key(
    run: Run, table: str, df: DataFrame, key_cols: Sequence[str], *inputs: str
) -> DataFrame:
    """Overwrite a hierarchy dimension, adding a surrogate key column named after the table."""
    keyed_df = df.withColumn(
        f"{table.removeprefix('dim_')}_sk", surrogate_key_hash(key_cols)
    )
    return run.store(table, keyed_df, notes=run.provenance(*inputs))


def load_supervisory_org(run: Run) -> DataFrame:
    """Overwrite the flattened department hierarchy."""
    flattened = flatten_department_hierarchy(run.shared(_get_latest_department_paths))
    return _write_with_surrogate_key(
        run,
        SUPERVISORY_ORG_TABLE,
        flattened,
        ["department_id"],
        "department_hierarchy",
        "worker_profile",
    )


def load_supervisory_org_layers(run: Run, tree: DataFrame | None = None) -> DataFrame:
    """Overwrite the department bridge table, by default reusing the flattened hierarchy's traversal."""
    bridge = build_department_bridge(
        run.shared(_get_latest_department_paths) if tree is None else tree
    )
    return _write_with_surrogate_key(
        run,
        SUPERVISORY_ORG_LAYERS_TABLE,
        bridge,
        SUPERVISORY_ORG_LAYERS_KEY,
        "department_hierarchy",
    )


def load_report_to(run: Run) -> DataFrame:
    """Overwrite the flattened manager hierarchy."""
    inputs = ("worker_job", "rescinded_transactions", "worker_profile")
    return _write_with_surrogate_key(
        run,
        REPORT_TO_TABLE,
        flatten_manager_hierarchy(run.shared(_get_latest_manager_chains)),
        ["employee_id"],
        *inputs,
    )


def load_report_to_layers(run: Run, chains: DataFrame | None = None) -> DataFrame:
    """Overwrite the manager bridge table, by default reusing the flattened hierarchy's traversal."""
    bridge = build_manager_bridge(
        run.shared(_get_latest_manager_chains) if chains is None else chains
    )
    return _write_with_surrogate_key(
        run,
        REPORT_TO_LAYERS_TABLE,
        bridge,
        REPORT_TO_LAYERS_KEY,
        "worker_job",
        "rescinded_transactions",
    )


def load_current_departments(run: Run) -> DataFrame:
    """Overwrite the current departments table, backfilling missing owners."""
    departments = fill_missing_owners(
        get_latest_departments(run),
        run.input("worker_job"),
        run.shared(latest_profiles),
    )
    return run.warehouse.replace(CURRENT_DEPARTMENTS_TABLE, departments)


def dim_supervisory_org_load(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Flatten the department hierarchy into 15 levels from the root, so reports can group by any level."""
    return load_supervisory_org(Run.start(spark, data_dir, **settings)).select(
        *SUPERVISORY_ORG_DISPLAY_COLUMNS
    )


def dim_supervisory_org_layers_load(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Build the bridge table from each department to its ancestors, so a single join selects a whole subtree."""
    run = Run.start(spark, data_dir, **settings)
    tree = build_department_tree(get_latest_departments(run), "department_name AS name")
    return load_supervisory_org_layers(run, tree).select(
        *SUPERVISORY_ORG_LAYERS_DISPLAY_COLUMNS
    )


def dim_report_to_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Flatten each worker's current manager chain into 15 levels."""
    return load_report_to(Run.start(spark, data_dir, **settings)).select(
        *REPORT_TO_DISPLAY_COLUMNS
    )


def dim_report_to_layers_load(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Build the bridge table from each worker to every direct and indirect manager."""
    run = Run.start(spark, data_dir, **settings)
    return load_report_to_layers(run, _build_manager_chains(latest_jobs(run))).select(
        *REPORT_TO_LAYERS_DISPLAY_COLUMNS
    )


def department_owner_backfill(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Backfill missing owners with the manager on the department's latest active job record, and refresh all labels."""
    departments = load_current_departments(Run.start(spark, data_dir, **settings))
    return departments.select(
        "department_id", "owner_ein", "owner_source", "dept_name_with_manager_name"
    )


def supervisory_org_owner_repair(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Propagate backfilled owners to the stored flattened hierarchy and return the manager per department and level.

    A department with no levels, e.g. one in a cycle, is returned with its own owner at level 0.
    """
    run = Run.start(spark, data_dir, **settings)
    flattened = (
        run.warehouse.read(SUPERVISORY_ORG_TABLE)
        if run.is_up_to_date(SUPERVISORY_ORG_TABLE)
        else load_supervisory_org(run)
    )
    owners = _with_preferred_name(
        load_current_departments(run),
        run.shared(latest_profiles),
        "owner_ein",
        "owner_name",
    )
    repaired = run.warehouse.revise(
        SUPERVISORY_ORG_TABLE, update_level_owners(flattened, owners)
    )
    without_levels = repaired.filter("level_1_id IS NULL").selectExpr(
        "department_id", "0", "department_id", "owner_ein", "owner_name"
    )
    return (
        _unpivot_levels(repaired, "manager_id", "manager_name")
        .withColumnRenamed("id", "level_id")
        .union(without_levels)
    )
