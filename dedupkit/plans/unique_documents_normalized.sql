SELECT doc_id, text, lang, source, n_chars FROM documents
QUALIFY row_number() OVER (
  PARTITION BY trim(regexp_replace(lower(text), '[ \t\r\n]+', ' ', 'g'), ' ') ORDER BY doc_id) = 1
