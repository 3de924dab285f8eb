"""Load user-supplied courses and department requirements into the stored catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.functions.text import first_match
from certkeep.operators.mutations import conform_to_schema
from certkeep.operators.numbering import OrderedRows
from certkeep.operators.selection import union_all
from certkeep.operators.skew import flag_matches, skew_join
from certkeep.quality.constraints import build_row_checks
from certkeep.quality.write_rules import DERIVED_ROW_RULES, RELATIONAL_RULES
from certkeep.run import Run
from certkeep.sources.changes import Changes, Merge
from certkeep.sources.schemas import COURSES, REQUIREMENTS, TableSpec
from certkeep.sources.scratch import materialize
from certkeep.sources.tables import Tables

INSERTED = "inserted"
ALREADY_PRESENT = "already_present"


def load_catalog(
    tables: Tables, courses: DataFrame, requirements: DataFrame, run: Run
) -> Changes:
    """Insert valid new courses and requirements into the catalog without updating existing rows.

    Missing columns get their defaults. Courses are processed first, in input order, then
    requirements in source id order; each row is validated against earlier inserts. Inserted
    requirements get new ids. ``details`` holds every input row's ``outcome`` and, for inserted
    requirements, the new id as ``stored_id``.
    """
    courses = _validate_courses(tables, _prepare_input_rows(courses, COURSES, run))
    new_courses = courses.where(_is_inserted()).select(COURSES.columns)
    updated_tables = tables.replacing(courses=tables.courses.unionByName(new_courses))
    requirements = _validate_requirements(
        updated_tables, _prepare_input_rows(requirements, REQUIREMENTS, run)
    )
    ordered_inserts = OrderedRows.by(requirements.where(_is_inserted()), "position")
    numbered_df = ordered_inserts.numbered(stored_id=tables.last_id("requirements"))
    new_requirements = numbered_df.withColumn("requirement_id", F.col("stored_id"))

    validated = [
        (COURSES, courses),
        (REQUIREMENTS, union_all([requirements.where(~_is_inserted()), numbered_df])),
    ]
    details = union_all(
        df.selectExpr(
            "*", f"'{spec.name}' AS table_name", f"string({spec.id_column}) AS row_key"
        ).drop("position")
        for spec, df in validated
    )
    return Changes(
        append={
            "courses": new_courses,
            "requirements": new_requirements.select(REQUIREMENTS.columns),
        },
        merge={
            f"refused_{spec.name}": _build_rejected_rows_merge(df, spec)
            for spec, df in validated
        },
        counts={
            "courses": new_courses.count(),
            "requirements": ordered_inserts.count(),
        },
        details=details.select("table_name", "row_key", "outcome", "stored_id"),
        waived={"courses": RELATIONAL_RULES, "requirements": DERIVED_ROW_RULES},
    )


def _is_inserted() -> Column:
    return F.col("outcome") == INSERTED


def _prepare_input_rows(df: DataFrame, spec: TableSpec, run: Run) -> DataFrame:
    position = F.struct(
        spec.id_column, F.monotonically_increasing_id().alias("arrival")
    )
    return materialize(
        conform_to_schema(df, spec, run.now).withColumn("position", position)
    )


def _validate_courses(tables: Tables, courses: DataFrame) -> DataFrame:
    too_long = [F.length(f.name) > f.max_length for f in COURSES.fields if f.max_length]
    checks = {
        ALREADY_PRESENT: F.col("is_present"),
        "missing_value": F.greatest(*map(F.isnull, COURSES.columns)),
        "too_long": F.greatest(*too_long),
        **build_row_checks(COURSES),
    }
    return _assign_outcome(courses, tables.courses, ["course_code"], checks)


def _validate_requirements(tables: Tables, requirements: DataFrame) -> DataFrame:
    df = flag_matches(
        requirements, tables.departments, ["department_id"], "has_department"
    )
    df = flag_matches(df, tables.courses, ["course_code"], "has_course")
    checks = {
        "unknown_department": ~F.col("has_department"),
        ALREADY_PRESENT: F.col("is_present"),
        "course_not_loaded": ~F.col("has_course"),
        "missing_value": F.isnull("is_required") | F.isnull("created_date"),
    }
    return _assign_outcome(
        df, tables.requirements, REQUIREMENTS.unique_keys["department_course"], checks
    )


def _assign_outcome(
    df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    checks: Mapping[str, Column],
) -> DataFrame:
    """Add ``outcome``. ``is_present`` flags keys already stored or inserted by an earlier row."""
    outcome = first_match(checks, INSERTED)
    df = flag_matches(
        df, existing_df.select(*key_cols).distinct(), key_cols, "is_present"
    )
    first_inserts = (
        df.where(outcome == INSERTED)
        .groupBy(*key_cols)
        .agg(F.min("position").alias("first"))
    )
    is_present = F.expr("is_present OR (position > first) IS TRUE")
    df = (
        skew_join(df, first_inserts, key_cols)
        .withColumn("is_present", is_present)
        .drop("first")
    )
    return materialize(df.withColumn("outcome", outcome))


def _build_rejected_rows_merge(validated_df: DataFrame, spec: TableSpec) -> Merge:
    """Build an upsert of rejected rows, keyed by content hash so reloads add no duplicates."""
    content = F.struct(*(name for name in spec.columns if name != "created_date"))
    rejected_df = validated_df.where(
        ~F.col("outcome").isin(INSERTED, ALREADY_PRESENT)
    ).select(
        *spec.columns,
        F.col("outcome").alias("rule"),
        F.md5(F.to_json(content)).alias("row_hash"),
    )
    return Merge(rejected_df.dropDuplicates(["row_hash"]), ["row_hash"])
