-- The cells of the upload, with the words for "no value" as null.
SELECT row_no,
    CASE WHEN COLUMNS(* EXCLUDE (row_no)) NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN COLUMNS(* EXCLUDE (row_no)) END
FROM upload_rows
