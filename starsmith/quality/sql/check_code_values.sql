-- Each spelling in the coded columns beside its cleansed value.
WITH labels(coded_column, code, label) AS (
    VALUES ('cst_gndr', 'F', 'Female'), ('cst_gndr', 'M', 'Male'),
           ('cst_marital_status', 'S', 'Single'), ('cst_marital_status', 'M', 'Married'),
           ('prd_line', 'M', 'Mountain'), ('prd_line', 'R', 'Road'),
           ('prd_line', 'S', 'Other Sales'), ('prd_line', 'T', 'Touring'),
           ('gen', 'F', 'Female'), ('gen', 'FEMALE', 'Female'),
           ('gen', 'M', 'Male'), ('gen', 'MALE', 'Male'),
           ('cntry', 'DE', 'Germany'), ('cntry', 'US', 'United States'),
           ('cntry', 'USA', 'United States')
)
SELECT table_name, column_name, raw_value,
       CASE WHEN table_name = 'erp_px_cat_g1v2' THEN raw_value
            WHEN column_name = 'cntry' THEN coalesce(label, nullif(trim(raw_value, ' '), ''), 'n/a')
            ELSE coalesce(label, 'n/a') END AS clean_value,
       row_count
FROM raw_values
LEFT JOIN labels ON coded_column = column_name AND code = upper(trim(raw_value, ' '))
WHERE column_name IN ('cst_gndr', 'cst_marital_status', 'prd_line', 'gen', 'cntry',
                      'cat', 'subcat', 'maintenance')
