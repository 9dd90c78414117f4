"""Declared schemas of the tables that the jobs read and write."""

IMAGE = "struct<origin: string, height: int, width: int, nchannels: int, mode: int, data: binary>"

# Change logs with one row per file write.
PHOTO_WRITES = "write_id bigint, path string, modified_at timestamp, content binary"
FEATURE_WRITES = "write_id bigint, path string, modified_at timestamp, content string"

DECODED_IMAGES = f"image_id bigint, image {IMAGE}"
FEATURE_VECTORS = (
    "item_id string, label string, features array<double>, extracted_at timestamp"
)
BREEDS = "label string, species string"

NETWORK_LAYERS = (
    "layer_no bigint, layer_name string, kind string, side int, n_in int, n_out int, "
    "weights array<float>, bias array<float>"
)
NETWORK_FILES = "network_id bigint, file_name string, content binary"
SAVED_MODELS = (
    "model_id bigint, label0 string, label1 string, num_iter int, step_size double, "
    "reg_param double, weights array<double>"
)
