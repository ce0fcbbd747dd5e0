-- uses: enrich_incremental_untimed
SELECT * EXCLUDE (interaction_id) FROM enrich_incremental_untimed
