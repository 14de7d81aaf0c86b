-- The rules that the queries share, restated for DuckDB. A definition ends at the next blank line.
-- Expressions take their inputs by the column names of a posting.

-- $white_space: Unicode White_Space and U+001C to U+001F, as a text to trim by
array_to_string(list_transform(
    range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288],
    lambda code: chr(code::INTEGER)), '')

-- $white_space_run: the same characters, as a pattern
'[\t-\r\x1c-\x1f\x{85}\p{Z}]+'

-- $word_start: opens a case-insensitive pattern for whole words
'(?i)(^|[^\p{L}\p{N}_])('

-- $word_end: closes it
')($|[^\p{L}\p{N}_])'

-- $clean_title: the title without decoration and stray white space
trim(regexp_replace(
    regexp_replace(coalesce(jobTitle, ''), '[\x{1F000}-\x{1FFFF}\x{2190}-\x{2BFF}]', '', 'g'),
    $white_space_run, ' ', 'g'), ' ')

-- $city: the location up to its first comma
trim(split_part(coalesce(location, ''), ',', 1), $white_space)

-- $company_key: what the spellings of a company have in common
nullif(lower(trim(regexp_replace(companyName, $white_space_run, ' ', 'g'), ' ')), '')

-- $title_seniority: what the title says, or null
CASE
    WHEN regexp_matches(jobTitle, $word_start || 'senior|staff|principal|lead|expert|architect' || $word_end) THEN 'senior'
    WHEN regexp_matches(jobTitle, $word_start || 'junior|graduate|intern|entry' || $word_end) THEN 'junior'
    WHEN regexp_matches(jobTitle, $word_start || 'mid|associate' || $word_end) THEN 'mid'
END

-- $level_seniority: what the experience level says, or null
CASE lower(trim(experienceLevel, $white_space))
    WHEN 'entry level' THEN 'junior' WHEN 'internship' THEN 'junior'
    WHEN 'associate' THEN 'mid' WHEN 'mid-senior level' THEN 'mid'
    WHEN 'director' THEN 'senior'
END

-- $seniority: the title first, the level second
coalesce($title_seniority, $level_seniority, 'unspecified')

-- $published: the date that publishedAt starts with, or null
CASE WHEN regexp_matches(publishedAt, '^\d{4}-\d{2}-\d{2}') THEN try_cast(publishedAt[:10] AS DATE) END

-- $time_pattern: ISO-8601 date, time and offset
'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)$'

-- $whole_score: the score truncated toward zero
try_cast(trunc(keywordMatchScorePercentage) AS BIGINT)

-- $finite_score: the score unless it is NaN or infinite
CASE WHEN isfinite(keywordMatchScorePercentage) THEN keywordMatchScorePercentage END

-- $snapshot_name: from location, keyword and as_of
lower($city) || '_' || replace(lower(trim(coalesce(keyword, ''), $white_space)), ' ', '_')
    || '_' || strftime(as_of, '%Y%m%d_%H%M%S')

-- $processed_columns: the 13 processed columns of a raw posting
jobId, $clean_title AS jobTitleClean, companyName, $city AS city, $seniority AS seniority,
contractType, workType, sector, publishedAt, keywordMatchScorePercentage, matchedKeywords,
unmatchedKeywords, jobUrl

-- $stored_columns: the warehouse columns of a processed posting, but for the stamp
jobId, jobTitleClean, companyName, city, seniority, contractType, workType, sector, publishedAt,
$whole_score AS keywordMatchScorePercentage,
coalesce(list_aggregate(matchedKeywords, 'string_agg', '|'), '') AS matchedKeywords,
coalesce(list_aggregate(unmatchedKeywords, 'string_agg', '|'), '') AS unmatchedKeywords, jobUrl

-- $load_stamp: the stamp of the queries' loads
'2024-02-01T00:00:00.000000+00:00'

-- $reload_stamp: the stamp of their repeated loads
'2024-02-02T00:00:00.000000+00:00'

-- $upserted: the warehouse after loading `batch`
SELECT * FROM batch UNION ALL SELECT * FROM warehouse_jobs ANTI JOIN batch USING (jobId)

-- $load_batch: the processed rows that a load takes
SELECT * FROM processed_postings WHERE jobId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY jobId ORDER BY row_id DESC) = 1

-- $rounded_mean_score: the mean of whole scores to one decimal, in exact arithmetic
sign(sum(keywordMatchScorePercentage))
    * ((20 * abs(sum(keywordMatchScorePercentage)) + count(keywordMatchScorePercentage))
        // nullif(2 * count(keywordMatchScorePercentage), 0)) / 10

-- $matched_skills: the pieces of a stored matchedKeywords
list_filter(string_split(coalesce(matchedKeywords, ''), '|'), lambda piece: piece <> '')

-- $unmatched_skills: the pieces of a stored unmatchedKeywords
list_filter(string_split(coalesce(unmatchedKeywords, ''), '|'), lambda piece: piece <> '')

-- $latest_hits: each posting's latest hit
SELECT * FROM raw_postings WHERE jobId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY jobId ORDER BY ingested_at_utc DESC, hit_id) = 1

-- $snapshot_postings: each snapshot's first hit of a posting
SELECT * FROM raw_postings QUALIFY row_number() OVER (PARTITION BY snapshot_id, jobId ORDER BY hit_id) = 1

-- $first_listings: each posting's first listing
SELECT * FROM board_listings WHERE jobId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY jobId ORDER BY listing_id) = 1

-- $lone_mark: finds a term that stands alone, once it is replaced by U+0001; a fixed pattern compiles once
'(^|[^\p{L}\p{N}_\x01])\x01($|[^\p{L}\p{N}_\x01])'

-- $skills: every skill with its lowercased terms
SELECT *, [lower(term) FOR term IN [keyword] || coalesce(aliases, []) IF term <> ''] AS terms FROM skill_profiles

-- $names_skill: whether a posting's text holds one of a skill's terms
coalesce(list_bool_or([
    regexp_matches(replace(lower(jobTitle), term, chr(1)), $lone_mark)
        OR regexp_matches(replace(lower(jobDescription), term, chr(1)), $lone_mark)
    FOR term IN terms]), false)

-- $match_fields: the match fields, aggregated over a posting's rows with each skill
coalesce(list(keyword ORDER BY skill_id) FILTER ($names_skill), []) AS matchedKeywords,
coalesce(list(keyword ORDER BY skill_id) FILTER (skill_id IS NOT NULL AND NOT $names_skill), []) AS unmatchedKeywords,
floor(100 * count(*) FILTER ($names_skill) / nullif(count(skill_id), 0) + 0.5) AS keywordMatchScorePercentage

-- $scored_listings: every distinct listing with its match fields for the default profile
SELECT listing.*, $match_fields
FROM (SELECT DISTINCT * FROM board_listings) listing LEFT JOIN ($skills) ON profile = 'default'
GROUP BY ALL

-- $catalog_needs: each posting with the distinct catalog keywords that it names
SELECT jobId, coalesce(list(DISTINCT keyword) FILTER ($names_skill), []) AS needs
FROM ($first_listings) LEFT JOIN ($skills) ON profile = 'catalog'
GROUP BY jobId

-- $search_matches: every pair of a saved search and a listing that it matches
SELECT DISTINCT search_id, listing_id, jobId, jobTitle, published
FROM (SELECT *, lower($city) AS place, $published AS published FROM board_listings)
JOIN (SELECT *, lower($city) AS place, lower(trim(keyword, $white_space)) AS phrase FROM saved_searches) USING (place)
WHERE (contains(lower(jobTitle), phrase) OR contains(lower(jobDescription), phrase))
  AND published_window IN ('r86400', 'r604800', 'r2592000')
  AND published::TIMESTAMP BETWEEN as_of - to_seconds(try_cast(published_window[2:] AS BIGINT)) AND as_of

-- $search_results: one match per search and posting
SELECT * FROM ($search_matches) QUALIFY row_number() OVER (PARTITION BY search_id, jobId ORDER BY listing_id) = 1

-- $archived_items: the items of each saved search's snapshot
SELECT search_id, as_of, snapshot_name, scored.*,
       (row_number() OVER (PARTITION BY search_id ORDER BY published DESC, scored.jobId NULLS LAST) - 1)::INTEGER AS item_pos
FROM (SELECT search_id, listing_id, published FROM ($search_results))
JOIN (SELECT search_id, as_of, max_items, $snapshot_name AS snapshot_name FROM saved_searches) USING (search_id)
JOIN ($scored_listings) scored USING (listing_id)
QUALIFY item_pos < max_items

-- $parsed_files: each snapshot file with its status, document, time and array of items
SELECT file_name, document, items,
       CASE WHEN document IS NULL THEN 'corrupt' WHEN items IS NULL THEN 'no_items'
            WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CASE WHEN regexp_matches(stamp, $time_pattern)
            THEN make_timestamp(epoch_us(try_cast(stamp AS TIMESTAMPTZ))) END AS ingested_at
FROM (
    SELECT file_name, CASE WHEN json_valid(content) THEN content::JSON END AS document,
           document ->> '$.ingested_at_utc' AS stamp,
           CASE WHEN json_type(document, '$.items') = 'ARRAY' THEN json_extract(document, '$.items[*]') END AS items
    FROM snapshot_files
)

-- $file_elements: every element of every file's items
SELECT file_name, ingested_at,
       CASE WHEN json_type(document, '$.run_id') = 'VARCHAR' THEN document ->> '$.run_id' END AS run_id,
       CASE WHEN json_type(document, '$.query.keyword') = 'VARCHAR' THEN document ->> '$.query.keyword' END AS query_keyword,
       CASE WHEN json_type(document, '$.query.location') = 'VARCHAR' THEN document ->> '$.query.location' END AS query_location,
       unnest(range(len(items)))::INTEGER AS item_pos, unnest(items) AS item
FROM ($parsed_files)

-- $file_items: the elements that are objects, as typed raw postings
SELECT file_name, item_pos, ingested_at, run_id, query_keyword, query_location,
       CASE WHEN json_type(item, 'jobId') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN item ->> 'jobId' END AS jobId,
       texts['jobTitle'] AS jobTitle, texts['companyName'] AS companyName, texts['location'] AS location,
       texts['experienceLevel'] AS experienceLevel, texts['contractType'] AS contractType,
       texts['workType'] AS workType, texts['sector'] AS sector, texts['publishedAt'] AS publishedAt,
       CASE WHEN json_type(item, 'keywordMatchScorePercentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (item ->> 'keywordMatchScorePercentage')::DOUBLE END AS keywordMatchScorePercentage,
       lists[1] AS matchedKeywords, lists[2] AS unmatchedKeywords,
       texts['jobUrl'] AS jobUrl, texts['jobDescription'] AS jobDescription
FROM (
    SELECT *,
           map_from_entries([(field, item ->> field) FOR field IN json_keys(item) IF json_type(item, field) = 'VARCHAR']) AS texts,
           [CASE WHEN json_type(item, field) = 'ARRAY'
                 THEN [CASE WHEN json_type(word) = 'VARCHAR' THEN word ->> '$' END FOR word IN (item -> field)::JSON[]] END
            FOR field IN ['matchedKeywords', 'unmatchedKeywords']] AS lists
    FROM ($file_elements) WHERE json_type(item) = 'OBJECT'
)

-- $file_statuses: each snapshot file with its status, time and item counts
SELECT file_name, status, ingested_at,
       CASE WHEN json_type(document, '$.item_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> '$.item_count' AS BIGINT) END AS declared_items,
       len(items) AS actual_items, declared_items = actual_items AS count_matches
FROM ($parsed_files)

-- $item_faults: one row per fault of an item
WITH elements AS ($file_elements), fields AS (
    SELECT file_name, item_pos, field, item -> field AS value,
           nullif(json_type(item, field), 'NULL') AS kind, item ->> 'publishedAt' AS publishedAt
    FROM elements, unnest([
        'jobId', 'jobTitle', 'companyName', 'location', 'experienceLevel', 'contractType', 'workType', 'sector',
        'publishedAt', 'keywordMatchScorePercentage', 'matchedKeywords', 'unmatchedKeywords', 'jobUrl', 'jobDescription'
    ]) AS posting(field)
    WHERE json_type(item) = 'OBJECT'
), checked AS (
    SELECT file_name, item_pos, field, CASE
        WHEN field = 'jobId' AND coalesce(value ->> '$', '') = '' THEN 'missing'
        WHEN kind IS NULL THEN NULL
        WHEN field = 'keywordMatchScorePercentage' THEN CASE
            WHEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'wrong_type'
            WHEN try_cast(value AS DOUBLE) NOT BETWEEN 0 AND 100 THEN 'out_of_range' END
        WHEN field LIKE '%matchedKeywords' THEN CASE
            WHEN kind <> 'ARRAY' OR NOT list_has_all(['VARCHAR'], json_type(value, '$[*]')) THEN 'wrong_type' END
        WHEN kind <> 'VARCHAR' THEN 'wrong_type'
        WHEN field = 'publishedAt' AND $published IS NULL THEN 'bad_date'
    END AS problem
    FROM fields
)
SELECT * FROM checked WHERE problem IS NOT NULL
UNION ALL
SELECT file_name, item_pos, '', 'not_object' FROM elements WHERE json_type(item) IS DISTINCT FROM 'OBJECT'

-- $observations: each posting's tracked values at each time that it was fetched
SELECT jobId, ingested_at_utc AS seen_at,
       {jobTitleClean: $clean_title, companyName: companyName, city: $city, seniority: $seniority,
        contractType: contractType, keywordMatchScorePercentage: $whole_score} AS tracked
FROM raw_postings WHERE jobId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY jobId, ingested_at_utc ORDER BY hit_id) = 1

-- $lifecycles: when each posting was seen and when it disappeared
WITH seen AS (
    SELECT jobId, min(ingested_at_utc) AS first_seen, max(ingested_at_utc) AS last_seen,
           count(DISTINCT snapshot_id) AS snapshots
    FROM raw_postings WHERE jobId IS NOT NULL GROUP BY jobId
), runs AS (
    SELECT snapshot_id, ingested_at_utc, dense_rank() OVER (ORDER BY query) AS search FROM snapshot_runs
), finders AS (
    SELECT DISTINCT jobId, search FROM raw_postings JOIN runs USING (snapshot_id)
)
SELECT seen.*, count(DISTINCT finders.search) AS searches,
       min(ingested_at_utc) FILTER (ingested_at_utc > last_seen) AS gone_at
FROM seen LEFT JOIN finders USING (jobId) LEFT JOIN runs USING (search)
GROUP BY ALL
