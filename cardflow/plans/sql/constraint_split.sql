-- uses: landed
SELECT file_id, line_no, array_to_string(landed.reasons, ',') AS reasons,
    len(landed.reasons)::INT AS reason_count, line_text
FROM landed WHERE NOT fits
