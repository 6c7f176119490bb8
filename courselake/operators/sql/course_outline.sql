WITH mods AS (
  SELECT course_id,
         list({'module_id': module_id, 'title': title, 'order_index': order_index,
               'materials': list_transform(
                   list_sort(list_transform(materials, lambda x: {'k1': x.order_index, 'k2': x.material_id,
                       'material_id': x.material_id, 'title': x.title, 'material_type': x.material_type,
                       'content_url': x.content_url, 'order_index': x.order_index})),
                   lambda y: {'material_id': y.material_id, 'title': y.title, 'material_type': y.material_type,
                         'content_url': y.content_url, 'order_index': y.order_index})}
              ORDER BY order_index, module_id) AS modules
  FROM modules
  GROUP BY course_id)
SELECT c.course_id, COALESCE(m.modules, []) AS modules
FROM courses c LEFT JOIN mods m ON m.course_id = c.course_id
