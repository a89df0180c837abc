-- Files a workbook batch processes, by case-sensitive suffix.
SELECT path AS source_path,
  regexp_extract(path, '([^/]*)$', 1) AS file_name,
  regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS stem,
  regexp_extract(path, '\.(xlsx|xlsb)$', 1) AS suffix,
  CAST(length AS BIGINT) AS length
FROM workbook_files WHERE regexp_matches(path, '\.(xlsx|xlsb)$')
