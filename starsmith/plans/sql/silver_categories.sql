-- The categories pass into the cleansed layer unchanged.
SELECT * FROM erp_px_cat_g1v2
