-- uses: upload_cells, clean_upload_fields
SELECT row_no, email, external_id, first_name, phone, 'neither email nor external_id' AS reason
FROM upload_cells ANTI JOIN clean_upload_fields USING (row_no)
