shape_id IS NOT NULL AND shape_pt_sequence IS NOT NULL AND shape_pt_lon IS NOT NULL AND shape_pt_lat IS NOT NULL
