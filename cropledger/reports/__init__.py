"""Reports on harvest, packing, costs and greenhouse occupancy."""
