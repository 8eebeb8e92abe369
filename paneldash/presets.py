"""Fixed parameters of the GDP dashboard.

The code lists themselves are data (the ``code_lists`` table); the values here
are the dashboard's display and range settings, kept in one place so every
query agrees on them.
"""

from __future__ import annotations

# Inclusive range of years the dashboard keeps after cleaning.
START_PERIOD = 1986
END_PERIOD = 2019

# Years always shown on the world milestone bar chart.
MILESTONES = (1990, 2000, 2008, 2009, 2010, 2019)

# Income-coverage suffixes removed from regional aggregate names.
REGION_SUFFIXES = ("(IDA & IBRD countries)", "(all income levels)")

# Names of the lists in the code_lists table.
TOTAL_LIST = "total"
REGIONAL_LIST = "regional"
EXCLUDED_LIST = "excluded"

# Top-k size of the ranking chart and page size of the report table.
TOP_N = 10
PAGE_SIZE = 10

# What the page shows when nothing has been selected.
PAGE_YEAR = 2019
PAGE_GROUPS = ("Low income", "Lower middle income")
PAGE_COUNTRY = "France"

# Display headers of the exported report table, in column order.
EXPORT_HEADERS = ("Pays", "Région", "Groupe de revenu", "Année", "PIB (USD)")

# Separators written between the parts of chart hover texts.
MAP_TOOLTIP_SEP = " <br>PIB: "
TOP10_TOOLTIP_PREFIX = "Pays: "

# Moment before which deliveries form the reproducible as-of panel.
AS_OF_CUTOFF = "2024-01-01 00:00:00+00:00"

# Stand-in panel built from the order tables: year range, regional suffix by
# region key modulo 3, and the customer key modulus that leaves a segment out.
ORDER_PANEL_START = 1995
ORDER_PANEL_END = 2000
ORDER_PANEL_SUFFIXES = (" (all income levels)", " (IDA & IBRD countries)", "")
ORDER_PANEL_NO_SEGMENT_MOD = 50
ORDER_PANEL_TOP_PERIOD = 2000
