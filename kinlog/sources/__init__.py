from kinlog.sources.tables import SCHEMAS, LEDGER_COLUMNS, read_table

__all__ = ["SCHEMAS", "LEDGER_COLUMNS", "read_table"]
