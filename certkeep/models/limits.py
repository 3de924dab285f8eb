"""Size limit for models that hold per-course data in driver memory."""

from pyspark.sql import DataFrame, Row

MAX_COURSES = 500_000


def collect_courses(courses: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per course, raising an error above ``MAX_COURSES`` rows."""
    rows = courses.take(MAX_COURSES + 1)
    if len(rows) > MAX_COURSES:
        raise ValueError(f"a model can hold at most {MAX_COURSES} courses")
    return rows
