FROM manifest_nodes WHERE resource_type IN ('source', 'model')
