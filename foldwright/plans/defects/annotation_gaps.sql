WITH annotated AS (SELECT image_id FROM defect_masks WHERE origin = 'annotator')
SELECT image_id, 'annotation' AS lacks FROM sheet_images ANTI JOIN annotated USING (image_id)
UNION
SELECT image_id, 'photograph' FROM annotated ANTI JOIN sheet_images USING (image_id)
