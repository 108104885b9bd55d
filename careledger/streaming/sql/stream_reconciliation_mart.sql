SELECT * FROM $incremental_reconciliation_mart
