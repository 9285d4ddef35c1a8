"""roadlens: road-crash analytics as Spark DataFrame jobs.

Four raw crash exports (vehicles, people, charges and damaged property) are
read as strings and answered with composable, deterministic DataFrame plans:
fatalities, injuries, hit-and-runs, alcohol, speeding, damage, data-quality
profiles, per-crash facts, approximate dashboards, report jobs that write
each answer to its own folder, and streaming jobs that keep answers current.
"""

__version__ = "0.1.0"
