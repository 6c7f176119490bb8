-- Five standard materials for every module.
SELECT m.module_id, s.order_index, s.heading || ': ' || m.title AS title, s.material_type,
       '/course/' || m.course_id || '/module/' || m.module_id || '/' || s.slug AS content_url
FROM modules m
CROSS JOIN (VALUES (1, 'Lecture Slides', 'Slide', 'slides'), (2, 'Reading Material', 'Document', 'reading'),
                   (3, 'Video Lecture', 'Video', 'video'), (4, 'Practice Exercises', 'Document', 'exercises'),
                   (5, 'Reference Link', 'Link', 'reference')) s(order_index, heading, material_type, slug)
