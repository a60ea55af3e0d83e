"""The star schema: dimensions, facts and reporting views built from the ERP's staging tables."""
