"""Query plans over the crash tables: analyses, profiles, summaries and reports."""
