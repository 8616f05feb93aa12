-- uses: valid_messages
SELECT * EXCLUDE (sent_at) FROM valid_messages
