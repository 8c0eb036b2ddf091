"""A Spark sales warehouse: builds a validated star schema and reports from CRM and ERP extracts."""
