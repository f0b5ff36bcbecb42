"""cohortlens: index-event cohort analytics on Spark.

From a cohort and its timestamped event tables (medications, vitals, labs,
body measures, blood products, ventilator events) the library derives exposure
and dosing summaries, baseline values, treatment episodes and safety signals
with range, interval and as-of joins, then produces descriptive statistics,
frequency tables, histograms and peer comparisons.  Everything is a DataFrame
transformation planned by Catalyst.
"""

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.plans.runner import Study

__all__ = ["DEFAULT", "Study", "StudyConfig"]
