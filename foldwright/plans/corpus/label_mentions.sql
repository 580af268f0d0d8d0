WITH mentions AS (
    SELECT text_id, catalog_label, transliteration, pdf_name, page_no, page_text
    FROM tablet_texts
    LEFT JOIN publication_pages ON contains(lower(page_text), lower(catalog_label))
    WHERE catalog_label <> '' AND length(transliteration) >= 10
    QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY pdf_name, page_no) = 1
)
SELECT text_id, catalog_label, pdf_name, page_no FROM mentions
