-- Whether each row of the log carries a promotion.
SELECT record_id, promotion_ids, has_promotion FROM $enriched_rows
