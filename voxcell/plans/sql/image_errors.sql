SELECT FOVId, reason FROM image_errors
