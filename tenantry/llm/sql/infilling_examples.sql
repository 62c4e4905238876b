-- Fill-in-middle examples, from an explicit list of each text's words.
WITH listed AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
        len(units) AS n,
        [('0x' || substr(sha256('42:' || doc_id), start, 8))::BIGINT FOR start IN [1, 9, 17, 25]] AS lots
    FROM documents
), cut AS (
    SELECT
        *,
        least(lots[1] % (n + 1), lots[2] % (n + 1)) AS first_cut,
        greatest(lots[1] % (n + 1), lots[2] % (n + 1)) AS second_cut,
        coalesce(array_to_string(units[1:first_cut], ''), '') AS prefix,
        coalesce(array_to_string(units[first_cut + 1:second_cut], ''), '') AS middle,
        coalesce(array_to_string(units[second_cut + 1:n], ''), '') AS suffix,
        CASE
            WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR lots[3] % 100 >= 50 THEN 'plain'
            WHEN lots[4] % 100 < 80 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM listed
)
SELECT
    doc_id,
    n,
    form,
    CASE WHEN form != 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form != 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
