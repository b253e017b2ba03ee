-- uses: preference_edits_validation
WITH newest AS (
    SELECT subscriber_id, min_baths, min_dorms, min_sup_m2, edit_id AS last_edit_id
    FROM preference_edits JOIN preference_edits_validation USING (edit_id)
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT *, if(subscriber_id IN (SELECT subscriber_id FROM subscribers), 'edited', 'inserted') AS state FROM newest
UNION ALL
SELECT subscriber_id, min_baths, min_dorms, min_sup_m2, NULL, 'kept'
FROM subscribers ANTI JOIN newest USING (subscriber_id)
