"""Operations KPIs.

Each KPI takes a modelled DataFrame and the grouping columns ``by``. It returns one row per group plus a grand total
flagged by ``is_total``. Rates include their numerator and denominator, and are null when the denominator is zero.
"""
