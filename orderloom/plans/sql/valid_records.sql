-- Each record whose quantity and amount are above zero, once, tidied and enriched.
SELECT * FROM $enriched_records WHERE qty > 0 AND amount > 0
