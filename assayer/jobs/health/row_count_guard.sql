SELECT count(*) AS row_count, count(*) AS reported_rows FROM purchase_summary
