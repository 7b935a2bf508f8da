"""The severity label derived from injury counts.

A crash is 'Fatal' if anyone died, else 'Serious' if anyone was seriously
injured, else 'Minor' if anyone had a minor injury, else 'No Injury'. A NULL
count never passes its test. The raw ``crashseverity`` text of the landed
records is a different, unchecked field and is never used for this label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def derived_severity(
    fatal: str = "fatalcount", serious: str = "seriousinjurycount", minor: str = "minorinjurycount"
) -> Column:
    return (
        F.when(F.col(fatal) > 0, F.lit("Fatal"))
        .when(F.col(serious) > 0, F.lit("Serious"))
        .when(F.col(minor) > 0, F.lit("Minor"))
        .otherwise(F.lit("No Injury"))
    )


# The same rule in SQL, for views and reference queries.
DERIVED_SEVERITY_SQL = (
    "CASE WHEN fatalcount > 0 THEN 'Fatal' "
    "WHEN seriousinjurycount > 0 THEN 'Serious' "
    "WHEN minorinjurycount > 0 THEN 'Minor' "
    "ELSE 'No Injury' END"
)
