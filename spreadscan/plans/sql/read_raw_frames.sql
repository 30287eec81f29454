SELECT seq, exchange, received_at, try(decode(payload)) AS text FROM feed_frames
