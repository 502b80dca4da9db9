-- uses: merged_facts
SELECT * FROM merged_facts
